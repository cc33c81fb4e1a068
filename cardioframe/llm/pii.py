"""Finds and masks personal data with column expressions only.

A pattern proposes spans, a checksum or range test confirms them, and words close by
raise or lower their score. E-mail addresses, IP addresses, card numbers and phone
numbers are always reported; the other kinds need a score of ``LEAST_SCORE``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SCORE = 0.5
#: Characters before and after a span in which context words count, and what one changes.
NEARBY = 50
CONTEXT_WEIGHT = 0.3
#: Words that speak against personal data of any kind.
DOUBT = r"(?i)\b(?:example|sample|dummy|version|isbn|checksum)\b"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _digits(text: Column) -> Column:
    return F.translate(text, " ().+-", "")


def passes_luhn(number: Column) -> Column:
    """Whether a text of digits has a valid Luhn check digit."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(number, F.length(number) - place, F.lit(1)).cast("int")
        twice = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def passes_mod97(code: Column) -> Column:
    """Whether an account code leaves 1 modulo 97 once its first four characters stand last."""
    turned = F.concat(F.substr(code, F.lit(5)), F.substr(code, F.lit(1), F.lit(4)))

    def add(rest: Column, place: Column) -> Column:
        value = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), F.substr(turned, place, F.lit(1))) - 1
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is found; ``hint`` is a cheap test that every text with a match passes.

    With ``head``, the pattern takes only that many characters and looks ahead for the whole
    in its first group, so a later match may begin inside one that fails its test.
    """

    name: str
    hint: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    always: bool = True
    head: int = 0


#: Country codes that account numbers (IBAN) begin with, by the length they prescribe.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD TG",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in ACCOUNT_LENGTHS.items())


# Each pattern starts only where its first run of characters does, or where the last match
# ended, and takes runs whole: a failed start is not tried again at every later character.
KINDS = [
    Kind(
        "email", "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True), 0.9, "mail|contact|write",
    ),
    Kind(
        "ip", r"[0-9]\.[0-9]",
        r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda found: found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"), 0.6, "ip|address|server|host",
    ),
    Kind(
        "card", "[0-9][ -]?[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        lambda found: F.length(_digits(found)).between(14, 19) & passes_luhn(_digits(found)), 0.8, "card|visa|credit|pay|payment",
    ),
    Kind(
        "phone", r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: F.length(_digits(found)).between(10, 15), 0.7, "phone|call|tel|mobile|fax",
    ),
    Kind(
        "iban", "[A-Z]{2}[0-9]{2}",
        rf"(?<![A-Za-z0-9])(?=((?:{_ACCOUNT})(?![A-Za-z0-9])))[A-Z]{{2}}[0-9]{{2}}",
        lambda found: passes_mod97(F.translate(found, " ", "")), 0.8, "iban|account|bank|konto|cuenta|compte", always=False, head=4,
    ),
    Kind(
        "ssn", "[0-9]-[0-9]{2}-[0-9]",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda found: F.lit(True), 0.3, "ssn|social|security", always=False,
    ),
]
_SPAN = "array<struct<start: bigint, rank: int, end: bigint, kind: string, score: double>>"


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each whole number combined with all before it, for example to running sums.

    Growing an array copies it, so the array is worked on in blocks of fixed size, and what
    the blocks before add comes last: time grows in proportion to the length.
    """
    size = 256

    def simple(some: Column) -> Column:
        def add(done: Column, value: Column) -> Column:
            return F.array_append(done, F.coalesce(combine(F.try_element_at(done, F.lit(-1)), value), value))

        return F.aggregate(some, F.array().cast("array<bigint>"), add)

    def joined(blocks: Column) -> Column:
        def finished(totals: Column) -> Column:
            def shifted(block: Column, k: Column) -> Column:
                before = F.get(totals, k - 1)
                return F.when(k == 0, block).otherwise(F.transform(block, lambda value: combine(before, value)))

            return F.flatten(F.transform(blocks, shifted))

        return _let(simple(F.transform(blocks, lambda block: F.element_at(block, -1))), finished)

    def in_blocks(some: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(some), F.lit(size))
        blocks = F.transform(starts, lambda start: simple(F.slice(some, start, F.lit(size))))
        return F.when(F.size(some) <= size, simple(some)).otherwise(_let(blocks, joined))

    return _let(values, in_blocks)


def _spans_of_kind(text: Column, rank: int, kind: Kind) -> Column:
    """Confirmed spans of one kind. The texts between the matches give their places."""

    def located(both: Column) -> Column:
        found, gaps = both["found"], both["gaps"]
        taken = (lambda hit: F.lit(kind.head)) if kind.head else F.length
        steps = F.transform(found, lambda hit, i: (taken(hit) + F.length(gaps[i])).cast("bigint"))

        def span(matched: Column, i: Column) -> Column:
            ahead = F.length(found[i]) - taken(found[i])
            end = matched + ahead
            after = F.substr(gaps[i + 1], ahead + 1, F.lit(NEARBY)) if kind.head else F.left(gaps[i + 1], F.lit(NEARBY))
            near = F.concat(F.right(gaps[i], F.lit(NEARBY)), F.lit(" | "), after)
            helps = F.when(near.rlike(rf"(?i)\b(?:{kind.context})\b"), CONTEXT_WEIGHT).otherwise(0.0)
            doubts = F.when(near.rlike(DOUBT), CONTEXT_WEIGHT).otherwise(0.0)
            return F.struct(
                (end - F.length(found[i])).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"),
                F.round(F.lit(kind.score) + helps - doubts, 2).alias("score"), kind.confirm(found[i]).alias("valid"),
            )

        def counts(s: Column) -> Column:
            return s["valid"] if kind.always else s["valid"] & (s["score"] >= LEAST_SCORE)

        spans = F.filter(F.transform(_running(steps, lambda a, b: a + b), span), counts)
        return F.transform(spans, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "rank", "end", "kind", "score")]))

    both = F.struct(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(int(kind.head > 0))).alias("found"), F.split(text, kind.pattern, -1).alias("gaps"))
    return F.when(text.rlike(kind.hint), _let(both, located)).otherwise(F.array().cast(_SPAN))


def personal_spans(text: Column) -> Column:
    """All spans of personal data in a text, by start and then in the order of KINDS.

    Each has start and end (code points, end exclusive), kind and score. Matches of one
    kind never overlap, except account numbers that both pass their test; those of different
    kinds may. A NULL text has none.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    found = F.array_sort(F.flatten(F.array(*[_spans_of_kind(text, rank, kind) for rank, kind in enumerate(KINDS)])))
    return F.when(text.rlike("[0-9@]"), found).otherwise(F.array().cast(_SPAN))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The spans of each document: doc_id, spans. One row for each row of ``docs``."""
    return docs.select(docs[id_column].alias("doc_id"), personal_spans(docs[text_column]).alias("spans"))


def summarize_personal_data(docs: DataFrame) -> DataFrame:
    """Counts of the four basic kinds, a digest of their spans, and all spans as kind:start:end."""
    spans = F.col("spans")

    def written(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long").alias(f"n_{KINDS[rank].name}")

    basic = sum(kind.always for kind in KINDS)
    return find_personal_data(docs).select(
        "doc_id",
        *[count(rank) for rank in range(basic)],
        F.sha2(written(F.filter(spans, lambda s: s["rank"] < basic)), 256).alias("base_sha256"),
        written(spans).alias("spans"),
    )


def masked(text: Column) -> Column:
    """The text with each stretch of personal data replaced by its kind in square brackets.

    Spans that overlap or adjoin become one stretch, named for the first.
    """
    size = 4096

    def replaced(both: Column) -> Column:
        blocks, spans = both["blocks"], both["spans"]

        def between(start: Column, end: Column) -> Column:
            # Taking parts of short blocks costs no walk from the start of the text.
            def part(k: Column) -> Column:
                first = F.greatest(start - k * size, F.lit(0))
                return F.substr(blocks[k.cast("int")], (first + 1).cast("int"), (F.least(end - k * size, F.lit(size)) - first).cast("int"))

            whole = F.array_join(F.transform(F.sequence(F.floor(start / size), F.floor((end - 1) / size)), part), "")
            return F.when(end > start, whole).otherwise("")

        def stretches_of(ends: Column) -> Column:
            """Spans that start beyond all earlier ones begin a stretch, which ends before the next such span."""
            firsts = F.filter(F.sequence(F.lit(0), F.size(spans) - 1), lambda i: (i == 0) | (spans[i]["start"] > F.get(ends, i - 1)))

            def stretch(firsts: Column) -> Column:
                return F.transform(firsts, lambda i, k: F.struct(
                    spans[i]["start"].alias("start"), F.get(ends, F.coalesce(F.get(firsts, k + 1), F.size(spans)) - 1).alias("end"), spans[i]["kind"].alias("kind")
                ))

            return _let(firsts, stretch)

        def written(stretches: Column) -> Column:
            def stretch(s: Column, i: Column) -> Column:
                before = F.coalesce(F.get(stretches, i - 1)["end"], F.lit(0))
                return F.concat(between(before, s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))

            rest = between(F.try_element_at(stretches, F.lit(-1))["end"], both["length"])
            return F.concat(F.array_join(F.transform(stretches, stretch), ""), rest)

        stretches = _let(_running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b)), stretches_of)
        return F.when(F.size(spans) == 0, F.lit(None)).otherwise(_let(stretches, written))

    both = F.struct(
        F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{size}}}"), F.lit(0)).alias("blocks"),
        personal_spans(text).alias("spans"),
        F.length(text).cast("bigint").alias("length"),
    )
    return F.when(text.rlike("[0-9@]"), F.coalesce(_let(both, replaced), text)).otherwise(text)


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in the text column masked; NULL texts stay NULL and no row is lost."""
    return docs.withColumn(text_column, masked(docs[text_column].cast("string")))
