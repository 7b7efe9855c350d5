"""The sentiment lexicon used to score messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    greatest,
    least,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from roomtone.functions.lookup import MAX_INLINE_ENTRIES, InlineMap

POLARITY, INTENSIFIER, NEGATOR = KINDS = ("polarity", "intensifier", "negator")

# Weights are in thousandths. A negator flips the sign of a value and halves it.
WEIGHT_SCALE = 1000
NEGATOR_WEIGHT = -500


class Lexicon:
    """A lexicon built from a table of ``word``, ``kind`` and ``weight`` with unique words.

    ``roles`` is the output of `build_word_roles`, and ``inline`` holds the same data as a lookup
    map. The map is embedded in every query plan, so a lexicon with more than ``max_words`` words
    is rejected unless the limit is raised.
    """

    def __init__(self, words: DataFrame, max_words: int = MAX_INLINE_ENTRIES):
        self.roles = build_word_roles(words)
        self.inline = InlineMap.of(self.roles, max_words)

    def fingerprint(self) -> str:
        """Return a hex checksum that changes whenever a word, kind or weight changes."""
        checksum = bit_xor(xxhash64("word", to_json("role")))
        return self.roles.agg(F.hex(zeroifnull(checksum))).first()[0]


def build_word_roles(words: DataFrame) -> DataFrame:
    """Map each ``word`` to a ``role`` struct with ``polarity``, ``factor`` or ``negates`` set."""
    # Clamp weights to prevent overflow. Anything beyond this already saturates a match's score.
    max_weight = WEIGHT_SCALE * WEIGHT_SCALE
    weight = greatest(lit(-max_weight), least(lit(max_weight), col("weight"))).cast(
        "bigint"
    )
    kind = col("kind")
    role = struct(
        when(kind == POLARITY, weight).alias("polarity"),
        when(kind == INTENSIFIER, weight).alias("factor"),
        when(kind == NEGATOR, True).alias("negates"),
    )
    return words.select("word", role.alias("role"))
