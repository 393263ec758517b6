"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyward.llm.corpus import text_or_empty
from tallyward.llm.words import WORD_PATTERN

REPEAT_WINDOW = 8
# The places in a window whose words make up its fingerprint.
_FINGERPRINT_OFFSETS = (0, 3, 7)
SYMBOL_PATTERN = r"[#*$%&|<>]"

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it was for on with as by at be this are from have not or
    der die das und den dem des ein eine ist zu von mit im auf für als nicht sich auch
    le la les de du un une et est en que qui dans pour pas par sur au ce il
    el los las del y una es por para con no se su al lo como
""".split()


@dataclass(frozen=True)
class Rule:
    """A count, or its ratio to the count ``per``, must lie between ``low`` and ``high``, both included."""

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None

    def broken(self, counts: Column) -> Column:
        """Compared in whole numbers, so a ratio right at a threshold passes, and so does zero out of zero."""
        value = counts[self.count]
        unit = counts[self.per] if self.per else lit(1)

        def excess(threshold: float) -> Column:
            exact = Fraction(threshold).limit_denominator(1_000_000)
            return value * exact.denominator - unit * exact.numerator

        too_low = lit(False) if self.low is None else excess(self.low) < 0
        return too_low if self.high is None else too_low | (excess(self.high) > 0)


BASE_RULES = (
    Rule("too_short", "n_words", low=20),
    Rule("repeated_passages", "n_repeat_words", per="n_words", high=0.3),
)

DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", low=2, high=12),
    Rule("symbols", "n_symbols", per="n_words", high=0.1),
    Rule("shouting", "n_capitals", per="word_chars", high=0.3),
    Rule("few_stop_words", "n_stop_words", per="n_words", low=0.03),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """``doc_id``, all ``COUNTS``, the names of the ``broken`` rules, and ``kept`` if there are none.

    Words are separated by ASCII white space, and only lines with a word count. ``n_dup_lines`` are those equal to
    an earlier line; ``n_repeat_words`` are the words in any run of eight that the text holds twice or more.

    Every row is judged alone and without a shuffle, so repeated rows and null ids pass through. A null or empty
    text has all counts zero. The cost of a text of n words is n log n. Other columns are ignored, and no rows
    give no rows.
    """
    unknown = {name for rule in rules for name in (rule.count, rule.per) if name} - set(
        COUNT_COLUMNS
    )
    if unknown:
        raise ValueError(f"rules refer to unknown counts: {sorted(unknown)}")

    def judge(counts: Column) -> Column:
        broken = array_compact(
            array(*(when(rule.broken(counts), rule.name) for rule in rules))
        )
        fields = [counts[name].alias(name) for name in COUNT_COLUMNS]
        return struct(
            *fields,
            broken.cast("array<string>").alias("broken"),
            (size(broken) == 0).alias("kept"),
        )

    text = text_or_empty()
    parts = struct(
        text.alias("text"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    verdict = _let(_let(parts, lambda bound: _compute_counts(bound, stop_words)), judge)
    # Unlike plain columns, those of a generator are not computed a second time by a filter on them.
    return documents.select("doc_id", inline(array(verdict)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, even where ``body`` reads it once per word."""
    return transform(array(value), lambda bound: body(bound))[0]


def _compute_counts(parts: Column, stop_words: Sequence[str]) -> Column:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]
    spellings = sorted(
        {
            spelling
            for word in stop_words
            for spelling in (word, word.capitalize(), word.upper())
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > REPEAT_WINDOW, _count_repeated_words(words)
        ).otherwise(0),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
        "n_lines": size(lines),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦▪]"))
        ),
        "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
    }
    return struct(*(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS))


def _ends_in_ellipsis(line: Column) -> Column:
    return _let(
        rtrim(line, lit(" \t\r")),
        lambda bare: bare.endswith("...") | bare.endswith("…"),
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs more than once.

    Equal windows have equal fingerprints, so only windows that share theirs are spelled out and compared.
    """

    def spelled_out(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        window = concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return struct(window.alias("window"), start.alias("start"))

    def covered(fingerprints: Column) -> Column:
        entries = transform(
            fingerprints, lambda fingerprint, start: shiftleft(fingerprint, 32) + start
        )
        suspects = _find_duplicate_entries(entries, lambda entry: shiftright(entry, 32))
        repeated = _find_duplicate_entries(
            transform(suspects, spelled_out), lambda entry: entry["window"]
        )
        any_shared = size(array_distinct(fingerprints)) < size(fingerprints)
        return when(
            any_shared, _let(sort_array(repeated["start"]), _count_covered_words)
        ).otherwise(0)

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    return _let(
        transform(
            starts,
            lambda start: xxhash64(*(words[start + n] for n in _FINGERPRINT_OFFSETS)),
        ),
        covered,
    )


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """The entries whose ``key`` another entry has too. Sorting them must bring equal keys together."""

    def beside_twin(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, n: key(entry).isin(
                *(key(get(ordered, n + side)) for side in (-1, 1))
            ),
        )

    return _let(sort_array(entries), beside_twin)


def _count_covered_words(starts: Column) -> Column:
    gains = transform(
        starts,
        lambda start, place: least(start - get(starts, place - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(gains, lit(0), lambda total, gain: total + gain)
