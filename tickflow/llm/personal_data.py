"""Personal data in texts: patterns propose, checks confirm, context weighs.

Each kind has a pattern. Card numbers must pass the Luhn check and bank
accounts (IBAN) the mod-97 check; address parts and digit counts are tested
too. A confirmed span starts from its kind's score, and words just before it
that name such data raise the score. Kinds that prove themselves (a valid
e-mail address, a card number) start above the limit; digit groups that could
be anything, like a social security number, need such a word.

Everything runs as SQL functions inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.texts import collected, documents, whole

MIN_SCORE = 0.5
CONTEXT_CHARS = 48
CONTEXT_SCORE = 0.3

# Characters of an account number (IBAN), by country.
ACCOUNT_CHARS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}


def account_pattern() -> str:
    """Matches the country code and captures the whole number, as long as its
    country has it; of other codes, the longest run that could be one.

    A match uses up the country code only, so a number is found even where
    something before it looked like the start of another.
    """
    known = [rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, codes in ACCOUNT_CHARS.items()]
    other = rf"(?!{'|'.join(ACCOUNT_CHARS.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{'|'.join([*known, other])})(?![A-Za-z0-9])))[A-Z]{{2}}"


SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def is_address(match: Column) -> Column:
    """Four numbers of at most 255, leading zeros allowed."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return match.rlike(rf"^{part}(?:\.{part}){{3}}$")


def luhn(number: Column) -> Column:
    """Every second digit from the right counts double, with 9 taken off above 9."""
    def value(c: Column, i: Column) -> Column:
        n = c.cast("int")
        return F.when(i % 2 == 0, n).otherwise(2 * n - F.when(n > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.reverse(F.split(number, "")), value), F.lit(0), lambda a, x: a + x) % 10 == 0


def is_card(match: Column) -> Column:
    number = digits(match)
    return F.when(F.length(number).between(13, 19), luhn(number)).otherwise(F.lit(False))


def is_account(match: Column) -> Column:
    """Country and check digits go last, letters count 10 to 35, remainder 1."""
    code = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(code, F.lit(5)), F.left(code, F.lit(4))), "")

    def step(a: Column, c: Column) -> Column:
        return F.when(c >= "A", a * 100 + F.ascii(c) - 55).otherwise(a * 10 + F.ascii(c) - 48) % 97

    return F.length(code).between(15, 34) & (F.aggregate(moved, F.lit(0), step) == 1)


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str  # possessive where a retry could not match either
    holds: Callable[[Column], Column]
    score: float
    context: str
    needs: str = ""  # a character without which nothing matches
    uses: int = 0  # characters a match uses up when the pattern captures more than it matches


KINDS = (
    # A match can only start where a run of name characters does, or where the last match ended.
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.7, "mail|contact|write", "@"),
    Kind("ip", r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_address, 0.6, r"\bip\b|address|host|server", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", is_card, 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(digits(m)).between(9, 15), 0.6,
         "phone|call|tel|mobile", "+"),
    Kind("iban", account_pattern(), is_account, 0.7, "iban|account|bank", uses=2),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.rlike("^(?:000|666|9)"), 0.3,
         "ssn|social security", "-"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def spans_of(kind: Kind, text: Column) -> Column:
    """Confirmed spans of one kind, in order; offsets in code points, end exclusive.

    The pieces between matches and the matches themselves, walked in turn,
    give each match its place. Its context is the text just before it, earlier
    matches included. In a list, each span that has context hands it on to the
    next one near by, however long the list is.
    """
    pairs = F.zip_with(
        F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(int(kind.uses > 0))),
        lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")),
    )

    def step(state: Column, pair: Column) -> tuple[Column, Column, Column]:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.coalesce(F.char_length(pair["match"]), F.lit(0))
        before = F.right(F.concat(state["before"], pair["gap"]), F.lit(CONTEXT_CHARS))
        near = F.lower(before).rlike(kind.context) | (start - state["named"] <= CONTEXT_CHARS)
        score = F.lit(kind.score) + F.when(near, F.lit(CONTEXT_SCORE)).otherwise(F.lit(0.0))
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
        confirmed = pair["match"].isNotNull() & kind.holds(pair["match"])
        used = pair["match"]
        if kind.uses:
            used = F.left(used, F.lit(kind.uses))
            confirmed &= start >= state["last"]
        kept = confirmed & (score >= MIN_SCORE)
        return F.struct(
            (start + F.coalesce(F.char_length(used), F.lit(0))).alias("at"),
            F.right(F.concat(before, used), F.lit(CONTEXT_CHARS)).alias("before"),
            F.when(confirmed & near, end).otherwise(state["named"]).alias("named"),
            F.when(kept, end).otherwise(state["last"]).alias("last"),
        ), span, kept

    none = F.array().cast(SPANS)
    begin = F.struct(
        F.lit(0).alias("at"), F.lit("").alias("before"), F.lit(-CONTEXT_CHARS - 1).alias("named"), F.lit(0).alias("last")
    )
    walked = collected(pairs, begin, step, SPANS)
    return F.when(text.contains(kind.needs), walked).otherwise(none) if kind.needs else walked


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and its ``spans`` (kind, start, end, score), by kind, then start.

    One row per row of ``docs``. Null texts count as empty and have no spans.
    Spans of different kinds may overlap; those of one kind never do.
    """
    text = whole(F.col(text_col))
    return docs.select(
        F.col(id_col).alias("doc_id"), F.concat(*[spans_of(kind, text) for kind in KINDS]).alias("spans")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the places of personal data in every document."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")

    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return find_personal_data(documents(spark, data_dir)).select(
        "doc_id",
        *[count_of(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"),
    )
