"""Credentials in text, with the parts of multipart credentials linked.

Some parts are secrets on their own: assigned passwords and tokens, access
identifiers, long hexadecimal keys.  Others, such as a bare 40-character key
or an endpoint address, are everyday text unless the parts that complete them
stand nearby.  Each text's parts are taken in order, with the nearest identifier
and secret on both sides; a weak part is reported when a complementary one lies
within the same scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetry.llm.spans import find, in_order, let, running

#: Kinds in report order; the last two are reported only when linked.
KINDS = ("assign", "access", "hex", "key", "endpoint")

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGN_VALUE = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
#: 40 characters as random keys have them: both cases and a digit, no longer run around them.
#: A key may follow "=" directly, as in environment files.
KEY = (
    r"(?<![A-Za-z0-9/+])(?=[A-Za-z0-9/+]{0,39}[0-9])(?=[A-Za-z0-9/+]{0,39}[A-Z])(?=[A-Za-z0-9/+]{0,39}[a-z])"
    r"[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])"
)
ENDPOINT = r"(?<![a-z])(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[A-Za-z0-9._~:/?#@%&=+-]+"

#: Code points between two parts of one credential, at most.
SCOPE = 400


def _spans(kind: str, found: Column) -> Column:
    return F.transform(
        found,
        lambda s: F.struct(
            F.lit(kind).alias("kind"),
            F.lit(KINDS.index(kind)).alias("rank"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            s["hit"].alias("text"),
        ),
    )


def _linked(parts: Column, scope: int) -> Column:
    """Parts in order, marked where an access identifier or another secret lies
    within ``scope`` of them."""
    far = 2**30
    kinds = {"near_id": ("access",), "near_secret": ("assign", "hex", "key")}

    def mark(p: Column, edges: Column, i: Column) -> Column:
        near = {
            name: (p["start"] - edges[f"{name}_before"][i] <= scope)
            | (F.element_at(edges[f"{name}_after"], -2 - i) - p["end"] <= scope)
            for name in kinds
        }
        return F.struct(*[p[c].alias(c) for c in ("kind", "rank", "start", "end", "text")], *[c.alias(n) for n, c in near.items()])

    def link(ordered: Column) -> Column:
        edges = []
        for name, own in kinds.items():
            ends = F.transform(ordered, lambda p: F.when(p["kind"].isin(*own), p["end"]).otherwise(-far))
            starts = F.transform(F.reverse(ordered), lambda p: F.when(p["kind"].isin(*own), p["start"]).otherwise(far))
            edges.append(running(ends, F.greatest, -far).alias(f"{name}_before"))
            edges.append(running(starts, F.least, far).alias(f"{name}_after"))
        return let(F.struct(*edges), lambda e: F.transform(ordered, lambda p, i: mark(p, e, i)))

    return let(parts, link)


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets", scope: int = SCOPE) -> DataFrame:
    """Add column ``into``: the credentials found in each whole text.

    An array of structs (kind, rank, start, end, text, near_id, near_secret)
    by start, then kind.  assign, access and hex parts are always reported.  A
    bare ``key`` is reported when an access identifier, and an ``endpoint``
    when an access identifier or any secret, lies within ``scope`` code points
    of it.  Parts of different kinds may overlap.  A null or empty text has an
    empty array; other columns and every row stay as they are.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(
        find(t, ASSIGN, t.rlike("[:=]")),
        lambda s: F.length(F.regexp_extract(s["hit"], ASSIGN_VALUE, 1)) >= 6,
    )
    every = F.concat(
        _spans("assign", assigned),
        _spans("access", find(t, ACCESS, t.contains("AKIA"))),
        _spans("hex", find(t, HEX, t.rlike("[0-9]|[a-f]{24}"))),
        _spans("key", find(t, KEY, t.rlike("[A-Za-z0-9/+]{40}"))),
        _spans("endpoint", find(t, ENDPOINT, t.contains("://"))),
    )
    reported = F.filter(
        _linked(in_order(every), scope),
        lambda p: (p["rank"] < 3)
        | ((p["kind"] == "key") & p["near_id"])
        | ((p["kind"] == "endpoint") & (p["near_id"] | p["near_secret"])),
    )
    return docs.withColumn(into, reported)


def redact_secrets(docs: DataFrame, text: str = "text", scope: int = SCOPE) -> DataFrame:
    """Replace every reported credential in ``text`` by ``[secret]``.

    Overlapping parts become one mark.  Texts without credentials, null ones
    included, are unchanged; no row is dropped.
    """
    found = find_secrets(docs, text, "_secrets", scope)
    t, parts = F.col(text), F.col("_secrets")

    def cut(whole: Column) -> Column:
        """The stretches between parts; one that starts inside an earlier part only extends what is cut."""
        gaps = F.zip_with(
            F.concat(parts["start"], F.array(F.length(t))), whole["ends"], lambda to, at: F.struct(at.alias("at"), (to - at).alias("length"))
        )
        kept = F.filter(gaps, lambda g: g["length"] >= 0)
        return F.transform(kept, lambda g: F.decode(F.substring(whole["wide"], 4 * g["at"] + 1, 4 * g["length"]), "UTF-32"))

    # Four bytes a code point: a stretch costs its own length, wherever it lies in the text.
    whole = F.struct(F.encode(t, "UTF-32").alias("wide"), running(parts["end"], F.greatest).alias("ends"))
    clean = F.array_join(let(whole, cut), "[secret]")
    return found.withColumn(text, F.when(F.size("_secrets") > 0, clean).otherwise(t)).drop("_secrets")
