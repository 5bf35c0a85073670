"""Find secrets in texts: by their form, and by looking too random to be text.

Passwords behind a telling name, access keys and long hexadecimal strings are
found by their form.  Any other long string of letters and digits is put to a
battery of tests.  Its encoding is inferred from its characters.  It is a
candidate if three tests find nothing against its being random: a chi-squared
test of the encoding's alphabet, a runs test and a test of serial correlation.
How unlikely such a string would be as text is its p-value, and a false-discovery
control over the candidates of each range of lengths decides how small it must be.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from pricelake.llm.storage import quoted, written
from pricelake.llm.text_blocks import text_blocks

#: Kinds of secrets with a form of their own: pattern, the group that is measured, and its least length.
FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
RANDOM = "random"
KINDS = [*FORMS, RANDOM]
# Hexadecimal runs are looked for only where they are long enough.
SEARCHES = [(kind, re.compile(form, re.ASCII), group, least) for kind, (form, group, least) in FORMS.items() if kind != "hex"]
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
LONG_STRING = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")

#: Alphabets in the order of their values; a string has the first one that holds all its characters.
ALPHABETS = [
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    digits + ascii_lowercase,
    digits + ascii_uppercase,
    ascii_uppercase + ascii_lowercase + digits + "+/",
    ascii_uppercase + ascii_lowercase + digits + "-_",
]

#: In European languages, the chance that two (three) letters of a text are equal.
TWO_EQUAL, THREE_EQUAL = 0.065, 0.0055
#: How often upper-case letters, lower-case letters, digits and signs take turns in names and paths.
CLASS_CHANGES = 0.15
#: A random string fails one of the three tests at this rate.
LEAST_CHANCE = 0.001
#: p-values are kept as tenths of their negative decimal logarithm.
MOST_LEVEL = 300

FOUND = "array<struct<kind: string, start: int, stop: int, lengths: int, level: int>>"


def upper_tail(z: float) -> float:
    """The chance that a standard normal value is above ``z``."""
    return math.erfc(z / math.sqrt(2)) / 2


def looks_random(values: np.ndarray, size: int) -> bool:
    """Whether no test rejects that the values are independent draws from ``range(size)``."""
    n = len(values)
    chi = size / n * float((np.bincount(values, minlength=size) ** 2).sum()) - n
    # The cube root of a chi-squared value over its mean is close to normal.
    spread = 2 / (9 * (size - 1))
    if upper_tail(((chi / (size - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(spread)) < LEAST_CHANCE:
        return False
    high = values >= size / 2
    above = int(high.sum())
    expected = 2 * above * (n - above) / n + 1
    variance = (expected - 1) * (expected - 2) / (n - 1)
    runs = 1 + int((high[1:] != high[:-1]).sum())
    if variance <= 0 or 2 * upper_tail(abs(runs - expected) / math.sqrt(variance)) < LEAST_CHANCE:
        return False
    apart = values - values.mean()
    correlation = float((apart[1:] * apart[:-1]).sum() / (apart**2).sum())
    return 2 * upper_tail(abs(correlation + 1 / n) * math.sqrt(n)) >= LEAST_CHANCE


def chance_as_text(string: str) -> float:
    """The chance that text has as few equal characters and as many changes of class as this string."""
    n = len(string)
    pairs = n * (n - 1) / 2
    equal = sum(k * (k - 1) / 2 for k in Counter(string).values())
    variance = pairs * TWO_EQUAL * (1 - TWO_EQUAL) + pairs * (n - 2) * 2 * (THREE_EQUAL - TWO_EQUAL**2)
    unlike = (pairs * TWO_EQUAL - equal) / math.sqrt(variance)
    classes = [1 if c.isdigit() else 2 if c.islower() else 3 if c.isupper() else 4 for c in string]
    # A capital before a small letter starts a word.
    changes = sum(a != b and (a, b) != (3, 2) for a, b in zip(classes, classes[1:]))
    expected = (n - 1) * CLASS_CHANGES
    mixed = (changes - expected) / math.sqrt(expected * (1 - CLASS_CHANGES))
    return upper_tail((unlike + mixed) / math.sqrt(2))


@lru_cache(maxsize=1)
def alphabet_values() -> list[dict[str, int]]:
    return [{c: i for i, c in enumerate(alphabet)} for alphabet in ALPHABETS]


def level_of(string: str) -> int:
    """How little a string that may be random is like text, in steps of a tenth of a power of ten; 0 for others."""
    used = set(string)
    for values in alphabet_values():
        if used <= values.keys():
            if not looks_random(np.array([values[c] for c in string]), len(values)):
                return 0
            return min(int(-10 * math.log10(max(chance_as_text(string), 1e-300))), MOST_LEVEL)
    return 0


def found_in(text: str) -> list[dict]:
    """Secrets of known form in a text, and all long strings beside them with their levels."""
    spans = []
    for kind, form, group, least in SEARCHES:
        spans += [(m.start(), m.end(), kind) for m in form.finditer(text) if m.end(group) - m.start(group) >= least]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    # Known secrets by their starts, each with the farthest stop so far.
    starts = sorted(a for a, _, _ in spans)
    stops = list(accumulate((b for _, b, _ in sorted(spans)), max))
    found = [{"kind": kind, "start": a, "stop": b, "lengths": 0, "level": 0} for a, b, kind in spans]
    for match in LONG_STRING.finditer(text):
        a, b = match.span()
        before = bisect_left(starts, b)
        if not before or stops[before - 1] <= a:
            # Lengths within half a power of two are judged together.
            found.append({"kind": RANDOM, "start": a, "stop": b, "lengths": int(2 * math.log2(b - a)), "level": level_of(match[0])})
    return sorted(found, key=lambda s: (s["start"], KINDS.index(s["kind"])))


def least_levels(found: DataFrame, false_share: float) -> dict[int, int]:
    """For each range of lengths, the lowest level at which at most ``false_share`` of the strings above it are text."""
    strings = found.select(F.explode("secrets").alias("s")).where(F.col("s.kind") == RANDOM)
    counts = strings.groupBy("s.lengths", "s.level").count().collect()  # at most 300 levels for each of some 60 lengths
    levels = {}
    for lengths in {row["lengths"] for row in counts}:
        of_level = Counter({row["level"]: row["count"] for row in counts if row["lengths"] == lengths})
        above, total = 0, of_level.total()
        for level in sorted(of_level, reverse=True):
            above += of_level[level]
            if level > 0 and total * 10 ** (-level / 10) <= false_share * above:
                levels[lengths] = level
    return levels


def find_secrets(docs: DataFrame, false_share: float = 0.001) -> DataFrame:
    """Replace ``text`` by ``secrets``: kind, start and stop of every secret in the whole text.

    Positions are characters, the stop is exclusive, and secrets are in the
    order of their starts, then of ``KINDS``.  Kinds of known form may overlap
    each other; ``random`` strings overlap none of them.  ``false_share`` is the
    expected share of ordinary strings among those reported as random.  Strings
    of digits only, or of letters of one case, are not told from text.  A NULL or
    empty text has no secrets.  Repeated rows, NULLs and all other columns are
    kept; a column ``secrets`` is replaced.  An empty table gives an empty result.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), *((c, pa.int32()) for c in ("start", "stop", "lengths", "level"))]))
        for rows, _, _ in text_blocks(batches):
            found = [found_in(text or "") for text in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column("row"), pa.array(found, kind)], names=["row", "secrets"])

    others = [F.col(quoted(c)) for c in docs.columns if c not in ("text", "secrets")]
    rows = docs.select(F.struct(*others, F.lit(0).alias("_")).alias("row"), "text")
    row = rows.schema["row"].dataType
    found = written(rows.mapInArrow(scan, StructType().add("row", row).add("secrets", DataType.fromDDL(FOUND))), "secrets")
    least = least_levels(found, false_share)
    table = F.create_map(*[F.lit(x) for pair in sorted(least.items()) for x in pair]) if least else F.lit(None).cast("map<int, int>")
    secrets = F.filter("secrets", lambda s: (s["kind"] != RANDOM) | F.coalesce(s["level"] >= table[s["lengths"]], F.lit(False)))
    secrets = F.transform(secrets, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))
    return found.select(*[F.col(f"row.{quoted(c)}") for c in row.names[:-1]], secrets.alias("secrets"))
