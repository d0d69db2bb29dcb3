"""Personal data in text: patterns propose, checksums confirm, context weighs.

All work is Spark SQL expressions over one row's text, so a scan needs no
shuffle and a long document costs time in proportion to its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetry.llm.spans import find, in_order

#: Kinds in report order.
KINDS = ("email", "ip", "card", "phone", "iban")

#: A match may start where the last one ended or outside a run of its own
#: characters; nothing else can match, and long runs are read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PARTS_FIT = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
#: 14 to 19 digits, single blanks or hyphens between them, and no more digits on either side.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Characters of an account number, and the countries that prescribe so many.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|EG|GT|HN|HU|LB|NI|PL|SV", 29: "BR|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def _iban() -> str:
    """Accounts of the prescribed length, whatever follows; of other countries, the longest reading."""
    known = [
        f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (f" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
        for n, countries in IBAN_LENGTHS.items()
    ]
    other = f"(?!{'|'.join(IBAN_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


IBAN = _iban()

#: Words shortly before a match that make its kind likelier.
CONTEXT_WORDS = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|reach)\b",
    "ip": r"(?i)\b(ip|address|host|server|login|from)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|debit|payment)\b",
    "phone": r"(?i)\b(phone|tel|telephone|mobile|call|fax)\b",
    "iban": r"(?i)\b(iban|account|bank|transfer|konto|compte|cuenta)\b",
}
#: Confidence of a bare pattern match, of one that a checksum or range check confirmed, and what context adds.
PATTERN_ONLY, CONFIRMED, CONTEXT_ADDS = 0.6, 0.85, 0.15


def mod97(account: Column) -> Column:
    """Remainder by 97 of an account number, its first four characters moved
    to the end and letters read as 10 to 35; 1 when valid."""
    turned = F.concat(F.substring(account, 5, 64), F.substring(account, 1, 4))
    digits = F.split(turned, "(?!^)(?!$)")

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(digits, F.lit(0), step)


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _spans(kind: str, found: Column, confirmed: float) -> Column:
    def describe(s: Column) -> Column:
        near = s["before"].rlike(CONTEXT_WORDS[kind])
        return F.struct(
            F.lit(kind).alias("kind"),
            F.lit(KINDS.index(kind)).alias("rank"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            s["hit"].alias("text"),
            (F.lit(confirmed) + F.when(near, CONTEXT_ADDS).otherwise(0.0)).alias("score"),
        )

    return F.transform(found, describe)


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "pii") -> DataFrame:
    """Add column ``into``: the personal data found in each whole text.

    An array of structs (kind, rank, start, end, text, score) by start, then
    kind.  Kinds: email; ip, with parts up to 255; card, 14 to 19 digits that
    pass Luhn; phone, ``+`` and 10 to 15 digits; iban, which has its
    country's length and passes mod 97.
    Spans of different kinds may overlap.  The score is 0 to 1; context never
    removes a span.  A null or empty text has an empty array.  All other
    columns and every row, repeats included, stay as they are.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    has_digit = t.rlike("[0-9]")
    email = find(t, EMAIL, t.contains("@"))
    ip = F.filter(find(t, IP, has_digit & t.contains(".")), lambda s: s["hit"].rlike(IP_PARTS_FIT))
    card = F.filter(find(t, CARD, has_digit), lambda s: F.call_function("luhn_check", _digits(s["hit"])))
    phone = F.filter(find(t, PHONE, t.contains("+")), lambda s: F.length(_digits(s["hit"])).between(10, 15))
    iban = F.filter(find(t, IBAN, has_digit), lambda s: mod97(F.replace(s["hit"], F.lit(" "), F.lit(""))) == 1)
    every = F.concat(
        _spans("email", email, PATTERN_ONLY),
        _spans("ip", ip, CONFIRMED),
        _spans("card", card, CONFIRMED),
        _spans("phone", phone, PATTERN_ONLY),
        _spans("iban", iban, CONFIRMED),
    )
    return docs.withColumn(into, in_order(every))
