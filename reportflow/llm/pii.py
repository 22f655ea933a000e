"""Find and mask personal data, learning from noisy rules instead of hand labels.

1. Finders propose spans, and regex, gazetteer and context labelers vote on each (``pii_rules``).
2. The corpus is reduced to a count for each combination of finder, votes and shape. That table
   has a fixed bound of a few thousand rows, and is all that is collected.
3. Expectation-maximisation estimates each labeler's reliability from it (``label_model``).
4. A logistic span classifier is trained on the resulting soft labels, and becomes an expression.

Texts are read by built-in functions only, and are never shuffled.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    encode,
    exp,
    explode,
    get,
    left,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from reportflow.llm.columns import bind, indexes, null_to_empty, prefix_sums, unwrap_row
from reportflow.llm.label_model import estimate_accuracies, log_odds, posterior
from reportflow.llm.logistic import fit_logistic
from reportflow.llm.pii_rules import (
    CONTEXT_CHARACTERS,
    FINDERS,
    KINDS,
    LABELERS,
    Finder,
    extract_digits,
)

# What is assumed of the regex, gazetteer and context labelers before any vote is seen.
ASSUMED_ACCURACIES = np.array([0.95, 0.8, 0.85])

_SHAPE_FEATURES = ("is_long", "mostly_digits", "mixed_case", "stands_alone")
_HINTS = list(dict.fromkeys(finder.hint for finder in FINDERS))


@dataclass(frozen=True)
class PiiModel:
    """For each finder, its labelers' ``accuracies`` and the classifier's ``coefficients``.

    The coefficients are those of the votes, then those of the shapes, then the bias.
    """

    accuracies: np.ndarray
    coefficients: np.ndarray
    threshold: float = 0.6

    def spans(self, text: str | Column) -> Column:
        """All personal data in a whole text, by kind as in ``KINDS`` and then by position.

        A span has ``kind``, ``start``, ``end`` (code points, the end excluded), ``base`` and the
        classifier's ``confidence``. Base spans are the sound matches of the fixed patterns for
        email, ip, card and phone. The classifier only adds to them, outside those of the same
        kind. Spans of different kinds may overlap. A null text has none.
        """

        def of_kind(kind: str, source: Column) -> Column:
            found = (
                self._accepted(n, source)
                for n, f in enumerate(FINDERS)
                if f.kind == kind
            )
            first, *others = found
            return _add_non_overlapping_spans(first, *others) if others else first

        return bind(
            _text_with_hints(text),
            lambda source: concat(*(of_kind(k, source) for k in KINDS)),
        )

    def find(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Every row of ``docs`` with its ``pii_spans``, which replaces a column of that name."""
        rows = docs.select(
            struct("*").alias("row"), self.spans(text_col).alias("spans")
        )
        return unwrap_row(rows, {"pii_spans": col("spans")})

    def redact(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Every row of ``docs``, with each span of its text replaced by a tag such as [EMAIL]."""
        return docs.withColumn(
            text_col, redact_spans(col(text_col), self.spans(text_col))
        )

    def _accepted(self, number: int, source: Column) -> Column:
        finder, (*weights, bias) = FINDERS[number], self.coefficients[number].tolist()

        def judged(candidate: Column) -> Column:
            traits = candidate["traits"]
            score = sum(
                (traits[n] * weight for n, weight in enumerate(weights)), lit(bias)
            )
            return struct(
                candidate["start"].alias("start"),
                candidate["end"].alias("end"),
                lit(finder.kind).alias("kind"),
                lit(finder.base).alias("base"),
                (1 / (1 + exp(-score))).alias("confidence"),
            )

        found = _find_candidates(finder, source)
        if finder.base:
            return transform(F.filter(found, lambda c: c["traits"][0] > 0), judged)
        return F.filter(
            transform(found, judged), lambda s: s["confidence"] >= self.threshold
        )


def fit_pii(docs: DataFrame, text_col: str = "text") -> PiiModel:
    """Learn from the candidates in all texts. Null texts have none, and repeated rows count again.

    A candidate that no labeler speaks for is taken as harmless. Where a corpus has few candidates
    or none, the model stays near ``ASSUMED_ACCURACIES``.
    """

    def traits(source: Column) -> Column:
        return array(
            *(_find_candidates(finder, source)["traits"] for finder in FINDERS)
        )

    by_finder = docs.select(
        posexplode(bind(_text_with_hints(text_col), traits)).alias("finder", "all")
    )
    table = (
        by_finder.select("finder", explode("all"))
        .groupBy("finder", "col")
        .count()
        .collect()
    )
    accuracies, coefficients = [], []
    for number in range(len(FINDERS)):
        rows = sorted(
            [*seen, 1, count] for finder, seen, count in table if finder == number
        )
        rows = np.array(rows, float).reshape(
            -1, len(LABELERS) + len(_SHAPE_FEATURES) + 2
        )
        inputs = rows[:, :-1]
        votes = rows[:, : len(LABELERS)]
        counts = rows[:, -1]
        accuracies.append(estimate_accuracies(votes, counts, ASSUMED_ACCURACIES))
        labels = posterior(votes, accuracies[-1]) * (votes > 0).any(axis=1)
        prior = np.pad(log_odds(accuracies[-1]), (0, len(_SHAPE_FEATURES) + 1))
        coefficients.append(fit_logistic(inputs, labels, counts, prior, pull=1.0))
    return PiiModel(np.array(accuracies), np.array(coefficients))


def redact_spans(text: Column, spans: Column) -> Column:
    """``text`` with a tag for each span. Overlapping spans share the tag of the first.

    The text is cut in a fixed-width encoding, where a cut costs nothing however far in it lies.
    """

    def rebuilt(parts: Column) -> Column:
        wide, covers = parts["wide"], parts["covers"]

        def between(start: Column, end: Column) -> Column:
            piece = substring(wide, 4 * start + 1, 4 * (end - start))
            # With a byte-order mark in front, one that is part of the text is not swallowed.
            return decode(concat(lit(b"\0\0\xfe\xff"), piece), "UTF-32")

        def tagged(cover: Column, i: Column) -> Column:
            following = coalesce(get(covers, i + 1)["start"], length(wide) / 4).cast(
                "int"
            )
            tag = concat(lit("["), upper(cover["kind"]), lit("]"))
            return concat(tag, between(cover["end"], following))

        opening = between(lit(0), covers[0]["start"])
        return concat(opening, array_join(transform(covers, tagged), ""))

    def masked(found: Column) -> Column:
        wide = encode(make_valid_utf8(text), "UTF-32")
        parts = struct(
            wide.alias("wide"), _merge_overlapping_spans(found).alias("covers")
        )
        return when(size(found) > 0, bind(parts, rebuilt)).otherwise(text)

    return bind(spans, masked)


def _merge_overlapping_spans(spans: Column) -> Column:
    """The stretches of text under any span, in order, each with the kind of its first span."""

    def merged(sides: Column) -> Column:
        opening, ends = sides["opening"], sides["ends"]
        # With starts and ends sorted apart, a stretch begins where all earlier spans have ended.
        firsts = F.filter(
            indexes(size(ends)),
            lambda i: (i == 0) | (opening[i]["start"] >= get(ends, i - 1)),
        )

        def stretches(places: Column) -> Column:
            def stretch(first: Column, n: Column) -> Column:
                last = coalesce(get(places, n + 1), size(ends)) - 1
                return opening[first].withField("end", ends[last])

            return transform(places, stretch)

        return bind(firsts, stretches)

    opening = sort_array(spans)
    ends = sort_array(spans["end"])
    return bind(struct(opening.alias("opening"), ends.alias("ends")), merged)


def _add_non_overlapping_spans(leading: Column, further: Column) -> Column:
    """The ``leading`` spans and those of ``further`` that overlap none of them, by position."""

    def marked(spans: Column, is_further: bool) -> Column:
        mark = lit(is_further).alias("is_further")
        return transform(spans, lambda span: struct(span.alias("span"), mark))

    def with_ends(entries: Column) -> Column:
        ends = sort_array(entries["span"]["end"])
        return struct(entries.alias("entries"), ends.alias("ends"))

    def kept(sides: Column) -> Column:
        entries, ends = sides["entries"], sides["ends"]

        def is_wanted(entry: Column, i: Column) -> Column:
            meets_earlier = get(ends, i - 1) > entry["span"]["start"]
            meets_later = entry["span"]["end"] > get(entries, i + 1)["span"]["start"]
            return ~(
                entry["is_further"] & coalesce(meets_earlier | meets_later, lit(False))
            )

        return F.filter(entries, is_wanted)["span"]

    in_order = sort_array(concat(marked(leading, False), marked(further, True)))
    return bind(bind(in_order, with_ends), kept)


def _text_with_hints(text: str | Column) -> Column:
    """The ``text``, and whether it holds each of the finders' ``hints``, each looked for once."""
    text = null_to_empty(text)
    hints = array(*(text.rlike(hint) for hint in _HINTS))
    return struct(text.alias("text"), hints.alias("hints"))


def _find_candidates(finder: Finder, source: Column) -> Column:
    """A finder's leftmost matches: ``start``, ``end``, and the votes and shapes as ``traits``.

    Positions come from the lengths of the matches and of the gaps between them.
    """

    def described(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def candidate(end: Column, i: Column) -> Column:
            value = values[i]
            before = right(gaps[i], lit(CONTEXT_CHARACTERS))
            shapes = _shape_features(value, before, left(gaps[i + 1], lit(1)))
            traits = array(
                *finder.votes(value, before), *(s.cast("int") for s in shapes)
            )
            start = end - length(value)
            return struct(
                start.alias("start"), end.alias("end"), traits.alias("traits")
            )

        strides = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(prefix_sums(strides), candidate)

    def with_gaps(values: Column) -> Column:
        gaps = when(size(values) > 0, split(source["text"], finder.pattern))
        return struct(values.alias("values"), gaps.alias("gaps"))

    matches = regexp_extract_all(source["text"], lit(finder.pattern), 0)
    matches = when(source["hints"][_HINTS.index(finder.hint)], matches).otherwise(
        array()
    )
    return bind(bind(matches, with_gaps), described)


def _shape_features(value: Column, before: Column, after: Column) -> list[Column]:
    """The ``_SHAPES``: traits that no labeler looks at, by which the classifier generalises."""
    return [
        length(value) >= 16,
        2 * length(extract_digits(value)) > length(value),
        value.rlike(r"\p{Lu}") & value.rlike(r"\p{Ll}"),
        ~concat(right(before, lit(1)), after).rlike(r"[\p{L}\p{N}_/-]"),
    ]
