"""Finding and masking secrets, with native expressions only and without shuffling any text.

Three patterns give the *base* spans, which always stand. Beyond them, every long token takes the
randomness tests, and becomes a span of the kind ``random`` if it passes the Benjamini-Hochberg
procedure. That runs over the whole corpus, apart for each encoding and class of length. So where
long words abound the bar is high, and it stays low for lengths that only generated keys reach.
"""

import codecs
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    arrays_zip,
    col,
    concat,
    create_map,
    decode,
    desc,
    encode,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    log2,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from sproutline.llm.documents import null_to_empty
from sproutline.llm.expressions import let, prefix_scan
from sproutline.llm.randomness import infer_encoding, natural_text_p_value

FALSE_DISCOVERY_RATE = 0.01
MASK = "[SECRET]"
RANDOM_KIND = "random"


class SecretRule(NamedTuple):
    """A match is a span if its ``group`` has at least ``least_length`` characters."""

    pattern: str
    group: int = 0
    least_length: int = 0


# Spans that start together are listed in this order.
BASE_RULES = {
    "assign": SecretRule(
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=12,
    ),
    "access": SecretRule("AKIA[A-Z0-9]{14,}"),
    "hex": SecretRule("[0-9a-f]{16,}"),
}

# The padding belongs to the span, but is not tested.
_TOKEN_RULE = SecretRule("([A-Za-z0-9+/_-]{20,})=*", group=1)
# Classes of length per doubling, and levels of p-value per halving down to the last level.
_LENGTH_CLASSES = 2
_P_LEVELS = 8
_MAX_LEVEL = 64 * _P_LEVELS
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def compute_fdr_thresholds(
    docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE
) -> dict[str, int]:
    """For each stratum with any discovery, the level of p-value from which a token is one.

    P-values are rounded up to fixed levels, which errs on the safe side. So all tokens are ranked
    through a histogram of bounded size, and one number is collected per encoding and length class.
    """
    tokens = regexp_extract_all("text", lit(_TOKEN_RULE.pattern), _TOKEN_RULE.group)
    histogram = (
        docs.select(explode(tokens).alias("token"))
        .select(inline(array(_score_token(col("token")))))
        .filter("stratum is not null")
        .groupBy("stratum", "level")
        .count()
    )
    stratum = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum.orderBy(desc("level")))
    bar = rate * rank / F.sum("count").over(stratum)
    passing = histogram.withColumn("bar", bar).filter(
        f"pow(0.5, level / {_P_LEVELS}) <= bar"
    )
    return dict(passing.groupBy("stratum").agg(F.min("level")).collect())


def find_secret_spans(text: Column | str, levels: Mapping[str, int]) -> Column:
    """A text's spans as ``kind, start, end``, in code points, by start and then by kind.

    Spans of different kinds may overlap, but a random token within one base span is not repeated.
    """
    text = null_to_empty(text)
    kinds = array(*map(lit, [*BASE_RULES, RANDOM_KIND]))
    needed = create_map(*(lit(item) for entry in levels.items() for item in entry))

    def spans_of(rule: SecretRule, kind: int) -> Column:
        sound = F.filter(
            _find_matches(text, rule), lambda m: length(m.value) >= rule.least_length
        )
        return transform(sound, lambda match: _make_span(match, kind))

    def is_discovery(match: Column) -> Column:
        strata = needed.cast("map<string, int>")
        return let(
            _score_token(match.value),
            lambda t: t.level >= try_element_at(strata, t.stratum),
        )

    def without_covered(spans: Column) -> Column:
        def listed(reached: Column) -> Column:
            return F.filter(
                spans, lambda s, i: (s.kind < len(BASE_RULES)) | (s.end > reached[i])
            )

        return let(_running_max_end(spans), listed)

    discoveries = F.filter(_find_matches(text, _TOKEN_RULE), is_discovery)
    spans = concat(
        *(spans_of(rule, kind) for kind, rule in enumerate(BASE_RULES.values())),
        transform(discoveries, lambda match: _make_span(match, len(BASE_RULES))),
    )
    listed = let(sort_array(spans), without_covered)
    return transform(listed, lambda s: struct(kinds[s.kind], s.start, s.end)).cast(
        _SPANS_SCHEMA
    )


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Add each document's ``spans``, as :func:`secret_spans` gives them.

    A null or empty text has none. The tokens of repeated rows are tested, and ranked, each time.
    """
    return docs.withColumn(
        "spans", find_secret_spans("text", compute_fdr_thresholds(docs, rate))
    )


def mask_secrets(
    docs: DataFrame, mask: str = MASK, rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Replace each stretch of text that spans cover by the mask.

    Every row stays. Texts without a secret, null ones too, and all other columns are unchanged.
    """

    def masked(spans: Column) -> Column:
        # Between the start of each span and the furthest end before it, the text is clean.
        starts = _running_max_end(spans)
        ends = concat(spans.start, array(length("text")))
        gaps = F.filter(
            zip_with(
                starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
            ),
            lambda gap, i: (gap.start < gap.end) | (i == 0) | (i == size(spans)),
        )
        clean = let(
            encode("text", "UTF-32"),
            lambda wide: transform(gaps, _make_utf32_slicer(wide)),
        )
        return when(size(spans) == 0, col("text")).otherwise(array_join(clean, mask))

    return docs.withColumn(
        "text",
        let(find_secret_spans("text", compute_fdr_thresholds(docs, rate)), masked),
    )


def _running_max_end(spans: Column) -> Column:
    """The furthest end before each span, and last that of them all."""
    return array_prepend(prefix_scan(spans.end, greatest), 0)


def _make_utf32_slicer(wide: Column):
    """Cuts ranges from a text in UTF-32, where finding a place does not take a walk up to it."""
    byte_order_mark = lit(codecs.BOM_UTF32_BE)

    def cut(gap: Column) -> Column:
        octets = wide.substr(4 * gap.start + 1, 4 * (gap.end - gap.start))
        return decode(concat(byte_order_mark, octets), "UTF-32")

    return cut


def _find_matches(text: Column, rule: SecretRule) -> Column:
    """The leftmost matches that do not overlap: ``start``, ``end`` and the group's ``value``."""

    def extract(group: int) -> Column:
        return regexp_extract_all(text, lit(rule.pattern), group)

    def located(found: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(found))
        strides = zip_with(gaps, found, lambda gap, match: length(gap) + length(match))
        ends = prefix_scan(strides, lambda a, b: a + b)
        zipped = arrays_zip(found, ends, extract(rule.group) if rule.group else found)
        matches = transform(
            zipped.cast("array<struct<text: string, end: int, value: string>>"),
            lambda m: struct((m.end - length(m.text)).alias("start"), m.end, m.value),
        )
        return when(size(found) > 0, matches).otherwise(array())

    return let(extract(0), located)


def _make_span(match: Column, kind: int) -> Column:
    return struct(
        match.start.alias("start"), lit(kind).alias("kind"), match.end.alias("end")
    )


def _score_token(token: Column) -> Column:
    """A token's ``stratum`` and the ``level`` of its p-value. Both are null if no encoding fits."""

    def tested(encoding: Column) -> Column:
        length_class = floor(_LENGTH_CLASSES * log2(length(token))).cast("string")
        p_value = natural_text_p_value(token, encoding) + 0.5 ** (
            _MAX_LEVEL / _P_LEVELS
        )
        level = when(encoding.isNotNull(), (-_P_LEVELS * log2(p_value)).cast("int"))
        stratum = concat(encoding, lit(" "), length_class)
        return struct(stratum.alias("stratum"), level.alias("level"))

    return let(infer_encoding(token), tested)
