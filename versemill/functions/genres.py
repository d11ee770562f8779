"""Genre label encoding and column expressions for decoding classifier output."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

UNKNOWN = "unknown"
# Default class names, ordered by zero-based label.
DEFAULT_GENRES = (
    "pop",
    "country",
    "blues",
    "rock",
    "jazz",
    "reggae",
    "hip hop",
    "hyperpop",
    UNKNOWN,
)


@dataclass(frozen=True)
class Genres:
    """Mapping between labels and genre names. Labels are fixed, so they never depend on the corpus contents."""

    names: tuple[str, ...] = DEFAULT_GENRES

    def __post_init__(self):
        if UNKNOWN not in self.names or len(set(self.names)) < len(self.names):
            raise ValueError(f"genres must be distinct and include {UNKNOWN!r}")

    @classmethod
    def from_rows(cls, rows: Iterable[Row]) -> "Genres":
        """Build the mapping from ``(genre, label)`` rows with consecutive labels starting at 0."""
        pairs = sorted((row.label, row.genre) for row in rows)
        if [label for label, _ in pairs] != list(range(len(pairs))):
            raise ValueError("labels must count from 0 without gaps or repeats")
        return cls(tuple(genre for _, genre in pairs))

    @property
    def unknown_label(self) -> int:
        """The label assigned to missing or unrecognized genres."""
        return self.names.index(UNKNOWN)

    def listed(self, genre: Column) -> Column:
        """Return the genre if it exactly matches a known name, otherwise ``unknown``."""
        return F.when(genre.isin(*self.names), genre).otherwise(UNKNOWN)

    def encode(self, genre: Column) -> Column:
        """Encode a genre as its integer label, using an exact match."""
        return (F.array_position(self._array(), self.listed(genre)) - 1).cast("int")

    def decode(self, label: Column) -> Column:
        """Return the genre name for a label or prediction, or null if there is no match."""
        return F.get(self._array(), label.cast("int"))

    def probability_map(self, probabilities: Column) -> Column:
        """Map genres to probabilities, truncating to the shorter array. A null array yields an empty map."""
        values = F.slice(F.coalesce(probabilities, F.array()), 1, len(self.names))
        return F.map_from_arrays(F.slice(self._array(), 1, F.size(values)), values)

    def _array(self) -> Column:
        return F.lit(list(self.names))


def argmax_label(probabilities: Column) -> Column:
    """Return the index of the highest probability, breaking ties by lowest index."""
    return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int")


def percent(probability: Column) -> Column:
    """Convert a probability to a percentage, rounded half up to two decimal places."""
    return F.round(probability * 100, 2)


def format_percentage(percentage: Column) -> Column:
    """Format a percentage for display, such as ``85.00%``."""
    return F.concat(percentage.cast("decimal(5,2)").cast("string"), F.lit("%"))


def confidence(probabilities: Column, genre: Column) -> Column:
    """Return a genre's probability as a percentage, or null if the genre is not in the map."""
    return percent(F.try_element_at(probabilities, genre))
