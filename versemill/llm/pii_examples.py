"""Generate synthetic training data for the PII model, for teams without their own annotations.

Real PII makes a poor training set because it is scarce and cannot be shared. Texts are generated from the templates
below, where ``9`` is a random digit, ``F`` a hexadecimal digit, ``B`` an integer from 0 to 255, ``W`` a random word
and ``C`` the Luhn check digit of a card number.
"""

import json
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Formats that are PII regardless of context.
_PII_TEMPLATES = {
    "email": (
        "W.W@W.com",
        "W99@W.W.W",
        "W [at] W [dot] com",
        "W(at)W(dot)W",
        "W.W at W dot org",
        "W at W dot W dot uk",
        "W @ W.net",
        "W[at]W.de",
        "W@W[.]com",
    ),
    "ip": (
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "B.B.B[.]B",
        "B dot B dot B dot B",
        "2001:db8::FFF:F",
        "FFFF:FFF:F:FFFF:F:F:FFF:FF",
    ),
    "card": (
        "499999999999999C",
        "299999999999999C",
        "5999 9999 9999 999C",
        "4999-9999-9999-999C",
        "6999.9999.9999.999C",
        "3799 999999 9999C",
        "3499.999999.9999C",
    ),
    "phone": (
        "+1 (999) 999-9999",
        "+44 99 9999 9999",
        "+49 999 9999999",
        "(999) 999-9999",
        "(099) 9999 9999",
        "999-999-9999",
        "999.999.9999",
        "099 9999 9999",
        "0999/9999999",
        "09 99 99 99 99",
    ),
}
# Ambiguous formats that count as phone numbers only after a phone-related prefix.
_BARE_PHONE_TEMPLATES = ("9999999999", "09999999999", "999 999 9999", "999 999 999")
_HARD_NEGATIVE_TEMPLATES = (
    *_BARE_PHONE_TEMPLATES,
    "2099-99-99",
    "99:99:99",
    "9.9.99",
    "399.B.999.B",
    "9.999.999.999",
    "B.B.B.9999",
    "9999999999999",
    "9999999999999999",
    "1999 2099 1999 2099",
    "9999-9999-9999-9999",
    "978-9-9999-9999-9",
    "2099-999999",
    "99.999999",
    "999.9999999",
    "99 999 999",
    "99.999.999",
    "#999999999",
    "FFFFFFFFFFFFFFFFFFFFFFFFFFFFFFFF",
    "W9999999999F",
    "0.9999999999999999",
    "FF:FF:FF:FF:FF:FF",
    "W at W.com",
    "W at W.W",
    "99 @ 9.99",
)
_CONTEXT_PREFIXES = {
    "email": ("write to", "e-mail:", "contact", "reach me:"),
    "ip": ("from IP", "host", "the server at", "client address"),
    "card": ("card", "Visa", "credit card number", "debit"),
    "phone": ("call", "phone:", "tel.", "mobile", "fax", "call me on"),
    None: (
        "order",
        "invoice no.",
        "ISBN",
        "serial",
        "part",
        "version",
        "tracking id",
        "total:",
        "timestamp",
    ),
}
_SCHEMA = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"


def generate_synthetic_annotations(
    spark: SparkSession, num_texts: int = 3000, seed: int = 42
) -> DataFrame:
    """Generate synthetic rows of ``text`` with ground-truth ``spans``. Deterministic for a given seed."""
    rng = random.Random(seed)
    examples_json = json.dumps(
        [_generate_annotated_text(rng) for _ in range(num_texts)]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(examples_json), _SCHEMA))
    )


def _generate_annotated_text(rng: random.Random) -> dict:
    text, spans = _fill_template("W W ", rng), []
    for _ in range(rng.randint(1, 3)):
        kind = rng.choice([*_PII_TEMPLATES, None, None, None])
        has_prefix = rng.random() < 0.4
        templates = _PII_TEMPLATES.get(kind, _HARD_NEGATIVE_TEMPLATES) + (
            _BARE_PHONE_TEMPLATES if has_prefix and kind == "phone" else ()
        )
        text += f"{rng.choice(_CONTEXT_PREFIXES[kind])} " if has_prefix else ""
        value = _fill_template(rng.choice(templates), rng)
        spans += (
            [{"kind": kind, "start": len(text), "end": len(text) + len(value)}]
            if kind
            else []
        )
        text += value + _fill_template(
            rng.choice(
                [" ", " W W W W W ", ", W W W W W ", ". W W W W W ", "\nW W W W W "]
            ),
            rng,
        )
    return {"text": text, "spans": spans}


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "9": lambda: rng.choice(string.digits),
        "F": lambda: f"{rng.randrange(16):x}",
        "B": lambda: str(rng.randrange(256)),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
    }
    value = re.sub("[9FBW]", lambda match: generators[match[0]](), template)
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    return value.replace(
        "C",
        str(
            -(
                sum(sum(divmod(2 * digit, 10)) for digit in digits[::2])
                + sum(digits[1::2])
            )
            % 10
        ),
    )
