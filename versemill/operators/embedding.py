"""Look up song tokens in a vocabulary table and average their word vectors."""

from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from versemill.functions import arrays
from versemill.operators.joins import salted_lookup
from versemill.runtime import Workspace, apply_arrow_udf, ship_package

BROADCAST_LIMIT_SETTING = "spark.versemill.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 << 20
# Maximum number of songs and tokens per block in the block-wise join.
_BLOCK_SONGS, _BLOCK_WORDS = 1 << 14, 1 << 22
_SONG_BATCH_SIZE = 2_048
# Longer words are excluded from the common-word broadcast, so its row count bounds its size in bytes.
_TYPICAL_WORD_BYTES = 64

# Maps a batch of word lists and a table covering all its in-vocabulary words to one struct per list.
Lookup = Callable[[pa.Array, pa.Table], pa.StructArray]
# Transforms a matrix with one row per song.
Activation = Callable[[np.ndarray], np.ndarray]


class WordTable:
    """A lookup table with one row per ``word`` and ``bytes_per_word`` bytes per row, excluding the word itself.

    The size is computed once, and the table is broadcast if it fits within ``spark.versemill.maxBroadcastBytes``.
    A larger table stays distributed and is joined to blocks of songs. The words used by the most blocks are broadcast,
    within the same limit, and each block receives only the rows for its remaining distinct words via a salted join.
    These are shuffled once per block rather than once per occurrence. The ``workspace`` owns the broadcasts and blocks.
    """

    def __init__(
        self, rows: DataFrame, bytes_per_word: int, workspace: Workspace = Workspace()
    ):
        self.rows = rows
        self._bytes_per_word = bytes_per_word
        self._workspace = workspace

    def consult(
        self,
        songs: DataFrame,
        words: Column,
        keep_cols: Sequence[str],
        lookup: Lookup,
        return_type: str,
    ) -> DataFrame:
        """Return each song's ``keep_cols`` and the fields that ``lookup`` computes from its ``words``."""
        broadcast_table = self._broadcast
        if broadcast_table is None:
            return self._consult_by_block(
                songs.select(*keep_cols, words.alias("_words")), lookup, return_type
            )

        def lookup_batch(word_lists: pa.Array) -> pa.Array:
            return lookup(word_lists, broadcast_table.value)

        # Wrap the UDF in a generator so that a downstream filter cannot make Spark evaluate it twice.
        return songs.select(
            *keep_cols,
            F.inline(F.array(apply_arrow_udf(lookup_batch, return_type, words))),
        )

    @property
    def _broadcast_limit(self) -> int:
        return int(
            self.rows.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
            )
        )

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        size_bytes = (
            self.rows.agg(F.sum(F.octet_length("word") + self._bytes_per_word)).first()[
                0
            ]
            or 0
        )
        return self._share(self.rows) if size_bytes <= self._broadcast_limit else None

    def _share(self, rows: DataFrame) -> Broadcast:
        broadcast_table = self._workspace.broadcast(
            rows.sparkSession, rows.toArrow().combine_chunks()
        )
        pa.default_memory_pool().release_unused()
        return broadcast_table

    def _common_words(self, block_words: DataFrame) -> DataFrame:
        """Return the words used by the most blocks, capped so that their rows fit within the broadcast limit."""
        block_counts = (
            block_words.filter(F.octet_length("word") <= _TYPICAL_WORD_BYTES)
            .groupBy("word")
            .count()
        )
        max_words = min(self._broadcast_limit, _DEFAULT_BROADCAST_LIMIT) // (
            self._bytes_per_word + _TYPICAL_WORD_BYTES
        )
        top_words = (
            block_counts.filter(F.col("count") > 1)
            .orderBy(F.desc("count"), "word")
            .limit(max(max_words, 0))
        )
        return F.broadcast(self._workspace.materialize(top_words.select("word")))

    def _consult_by_block(
        self, songs: DataFrame, lookup: Lookup, return_type: str
    ) -> DataFrame:
        keep_schema = songs.drop("_words").schema

        def lookup_block(block: pa.Table, rare_entries: pa.Table) -> pa.Table:
            word_lists = block["_words"].combine_chunks()
            entries = pa.concat_tables(
                [
                    broadcast_table.value,
                    rare_entries.select(broadcast_table.value.column_names).cast(
                        broadcast_table.value.schema
                    ),
                ]
            )
            return block.select(keep_schema.names).append_column(
                "_found", lookup(word_lists, entries)
            )

        # Block keys depend on row positions, so materialize them before two branches of the plan read them.
        blocks = self._workspace.materialize(
            songs.withColumn("_block", _length_block_key(F.array_size("_words")))
        )
        block_words = blocks.select(
            F.col("_block").alias("_wanted_by"), F.explode("_words").alias("word")
        ).distinct()
        block_words = self._workspace.materialize(block_words)
        common_words = self._common_words(block_words)
        broadcast_table = self._share(self.rows.join(common_words, "word", "left_semi"))
        rare_block_words, rare_vocab = (
            df.join(common_words, "word", "left_anti")
            for df in (block_words, self.rows)
        )
        entries = salted_lookup(
            rare_block_words,
            rare_vocab,
            ["word"],
            ["_wanted_by"],
            "inner",
            hint="merge",
        )
        ship_package(songs.sparkSession)
        schema = StructType(
            [*keep_schema, StructField("_found", DataType.fromDDL(return_type))]
        )
        result = (
            blocks.groupBy("_block")
            .cogroup(entries.groupBy("_wanted_by"))
            .applyInArrow(lookup_block, schema)
        )
        return result.select(*keep_schema.names, "_found.*")


class WordVectors(WordTable):
    """An embedding table of ``word`` and ``vector``, where every vector has dimension ``size``."""

    def __init__(self, rows: DataFrame, size: int, workspace: Workspace = Workspace()):
        element_bytes = 4 if dict(rows.dtypes)["vector"] == "array<float>" else 8
        super().__init__(rows.select("word", "vector"), size * element_bytes, workspace)
        self.size = size

    def embed(
        self,
        songs: DataFrame,
        words: Column,
        keep_cols: Sequence[str],
        activation: Activation | None = None,
    ) -> DataFrame:
        """Return ``keep_cols``, ``known_stems`` and each song's mean word vector as ``features``.

        Out-of-vocabulary words count as zero vectors, and an empty word list yields a zero vector. ``activation``
        is applied to the matrix of means in the same task.
        """
        size = self.size

        def embed_batch(word_lists: pa.Array, table: pa.Table) -> pa.StructArray:
            indices, known_offsets, lengths = _lookup_word_indices(word_lists, table)
            means = _compute_mean_vectors(
                arrays.to_matrix(table["vector"], size),
                indices,
                known_offsets,
                lengths,
                np.float64,
            )
            features = arrays.from_matrix(activation(means) if activation else means)
            known_counts = pa.array(np.diff(known_offsets), pa.int32())
            return pa.StructArray.from_arrays(
                [known_counts, features], ["known_stems", "features"]
            )

        return self.consult(
            songs,
            words,
            keep_cols,
            embed_batch,
            "known_stems int, features array<double>",
        )

    def embed_packed(
        self, songs: DataFrame, words: Column, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Return ``keep_cols`` and the ``features`` of ``embed`` as packed 32-bit floats."""
        size = self.size

        def embed_batch(word_lists: pa.Array, table: pa.Table) -> pa.StructArray:
            means = _compute_mean_vectors(
                arrays.to_matrix(table["vector"], size),
                *_lookup_word_indices(word_lists, table),
                np.float32,
            )
            return pa.StructArray.from_arrays(
                [arrays.pack_vectors(means)], ["features"]
            )

        return self.consult(songs, words, keep_cols, embed_batch, "features binary")

    def embed_compactly(
        self, songs: DataFrame, words: Column, keep_cols: Sequence[str]
    ) -> tuple[DataFrame, arrays.UnpackFunction]:
        """Return ``keep_cols`` and binary ``features`` for songs with a non-zero mean vector, plus an unpack function.

        The features unpack to the same 32-bit floats as ``embed_packed``. If the table is broadcast, they store only
        the song's token count and word indices, which take far less space, and the mean is recomputed on each unpack.
        """
        size, broadcast_table = self.size, self._broadcast

        def pack_features(word_lists: pa.Array, table: pa.Table) -> pa.StructArray:
            indices, offsets, lengths = _lookup_word_indices(word_lists, table)
            means = _compute_mean_vectors(
                arrays.to_matrix(table["vector"], size),
                indices,
                offsets,
                lengths,
                np.float32,
            )
            if broadcast_table is None:
                features = arrays.pack_vectors(means)
            else:
                encoded = np.insert(indices.astype(np.int32), offsets[:-1], lengths)
                bounds = pairwise(offsets + np.arange(len(offsets)))
                features = pa.array(
                    [encoded[start:end].tobytes() for start, end in bounds], pa.binary()
                )
            return pa.StructArray.from_arrays(
                [means.any(1), features], ["has_direction", "features"]
            )

        def unpack_features(features: arrays.ArrowColumn) -> np.ndarray:
            if broadcast_table is None:
                return arrays.unpack_vectors(features, size)
            encoded = np.frombuffer(b"".join(features.to_pylist()), np.int32)
            starts = arrays.counts_to_offsets(
                pc.binary_length(features).to_numpy() // encoded.itemsize
            )
            indices = np.delete(encoded, starts[:-1])
            offsets = starts - np.arange(len(starts))
            matrix = arrays.to_matrix(broadcast_table.value["vector"], size)
            return _compute_mean_vectors(
                matrix, indices, offsets, encoded[starts[:-1]], np.float32
            )

        embedded = self.consult(
            songs,
            words,
            keep_cols,
            pack_features,
            "has_direction boolean, features binary",
        )
        return embedded.filter("has_direction").drop("has_direction"), unpack_features

    def project(self, directions: np.ndarray) -> "WordVectors":
        """Replace each vector with its dot products with the rows of ``directions``."""
        size = self.size

        def project_batch(vectors: pa.Array) -> pa.Array:
            # Unlike a BLAS product, einsum gives bitwise-identical results regardless of how rows are batched.
            return arrays.from_matrix(
                np.einsum(
                    "ij,kj->ik",
                    arrays.to_matrix(vectors, size).astype(float),
                    directions,
                )
            )

        projected = self.rows.withColumn(
            "vector", apply_arrow_udf(project_batch, "array<double>", "vector")
        )
        return WordVectors(projected, len(directions), self._workspace)


def is_nonzero(vector: Column | str) -> Column:
    """Return whether a vector has any non-zero element."""
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)


def _lookup_word_indices(
    word_lists: pa.Array, table: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of in-vocabulary words, each list's offsets into them, and each list's full length."""
    tokens, offsets = arrays.flatten(word_lists)
    indices = pc.index_in(tokens, table["word"])
    known_offsets = arrays.counts_to_offsets(
        indices.is_valid().to_numpy(zero_copy_only=False)
    )[offsets]
    return indices.drop_null().to_numpy(), known_offsets, np.diff(offsets)


def _compute_mean_vectors(
    matrix: np.ndarray,
    rows: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    kind: type,
) -> np.ndarray:
    """Average the vectors selected by ``_lookup_word_indices`` in double precision and store them as dtype ``kind``."""
    means = np.empty((len(lengths), matrix.shape[1]), kind)
    for batch in arrays.pieces(np.arange(len(lengths)), _SONG_BATCH_SIZE):
        sums = arrays.sum_segments(matrix, offsets[batch[0] : batch[-1] + 2], rows)
        means[batch] = np.divide(sums, np.maximum(lengths[batch], 1)[:, None], out=sums)
    return means


def _length_block_key(length: Column) -> Column:
    """Build a block key that groups nearby songs of similar length. Blocks of longer songs have fewer rows."""
    length_bucket = F.ceil(
        F.log2(F.greatest(length, F.lit(_BLOCK_WORDS // _BLOCK_SONGS)))
    )
    block_index = F.floor(
        F.monotonically_increasing_id() * F.pow(2, length_bucket) / _BLOCK_WORDS
    )
    return F.xxhash64(length_bucket, block_index)
