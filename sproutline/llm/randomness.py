"""A battery of tests, in native expressions, that tells generated tokens from written ones.

A token's encoding is the smallest alphabet that holds it. Against uniform draws from that alphabet
it takes chi-squared tests of its symbols and of its share of digits, a test of its runs above and
below the alphabet's middle, and a test of the correlation between neighbours. Each gives a squared
standard score, and their sum is the token's *departure*: about 4 for a random token of any length.

Written text departs further with every character. So the hypothesis to be refuted is "written": a
departure of at least ``WRITTEN_DEPARTURE`` per character. A short token cannot refute it, however
random it looks, and a long random one does so firmly.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    create_map,
    exp,
    greatest,
    length,
    lit,
    pi,
    position,
    regexp_count,
    replace,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from sproutline.llm.expressions import let, total

NATURAL_TEXT_DEVIATION = 1.0

# The alphabets of common encodings, the smallest first, each in the order of its values.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}

_N_TESTS = 4


def infer_encoding(token: Column) -> Column:
    """The name of the first encoding whose alphabet holds the token, or null."""
    fits = (when(btrim(token, lit(ENCODINGS[name])) == "", name) for name in ENCODINGS)
    return coalesce(*fits)


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """The squared standard scores ``uniformity, digits, runs, serial`` of two or more symbols."""
    alphabets = create_map(
        *(lit(text) for entry in ENCODINGS.items() for text in entry)
    )

    def ranked(alphabet: Column) -> Column:
        size = length(alphabet)
        centred = transform(
            split(token, ""), lambda symbol: position(symbol, alphabet) - (size + 1) / 2
        )
        return let(centred, lambda values: scores(alphabet, size, values))

    def scores(alphabet: Column, size: Column, values: Column) -> Column:
        n = F.size(values).cast("double")

        def count(symbol: Column) -> Column:
            return n - length(replace(token, symbol))

        def n_digits(text: Column) -> Column:
            return regexp_count(text, lit("[0-9]"))

        chi_squared = (
            total(split(alphabet, ""), lambda symbol: count(symbol) ** 2) * size / n - n
        )
        digit_share = n_digits(alphabet) / size
        steps = F.size(values) - 1
        products = transform(
            F.slice(values, 2, steps), lambda value, i: value * values[i]
        )
        crossings = F.size(F.filter(products, lambda product: product < 0))
        variance = (size**2 - 1) / 12
        excess = greatest(chi_squared - (size - 1), lit(0.0))
        return struct(
            (excess**2 / (2 * (size - 1) * (1 - 1 / n))).alias("uniformity"),
            _binomial_score(n_digits(token), n, digit_share).alias("digits"),
            _binomial_score(crossings, steps, lit(0.5)).alias("runs"),
            ((total(products, lambda product: product) / variance) ** 2 / steps).alias(
                "serial"
            ),
        )

    return let(alphabets[encoding], ranked)


def natural_text_p_value(token: Column, encoding: Column) -> Column:
    """The chance that written text of the token's length would depart as little as the token does.

    That departure is a non-central chi-squared variable, whose root is close to normal.
    """
    departure = let(
        run_randomness_tests(token, encoding),
        lambda s: s.uniformity + s.digits + s.runs + s.serial,
    )
    expected_root = sqrt(NATURAL_TEXT_DEVIATION * length(token) + _N_TESTS - 1)
    return let(sqrt(departure) - expected_root, _normal_cdf)


def _binomial_score(successes: Column, trials: Column, chance: Column) -> Column:
    return (successes - trials * chance) ** 2 / (trials * chance * (1 - chance))


def _normal_cdf(z: Column) -> Column:
    """Börjesson and Sundberg's approximation, within 0.3% even far into the tails."""
    density = exp(-z * z / 2) / sqrt(2 * pi())
    tail = density / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
    return when(z < 0, tail).otherwise(1 - tail)
