"""Secret scans: strong patterns, and weak parts of credentials that stand close together.

Everything here is a column expression, so texts never leave the JVM and are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with one start are listed; the first three are reported always.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
BASE = KINDS[:3]

VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN = r"((?i:password|passwd|secret|token|api_?key))" + VALUE
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
IDENTIFIER = r"((?i:user_?name|user_?id|login|client_?id|account_?id|access_?key_?id))" + VALUE
ENDPOINT = r"""(?:https?|ftp|ssh|jdbc:[a-z0-9]+|postgres|mysql|mongodb|redis|amqp)://[^\x00-\x20"'<>]+"""

SPAN = "array<struct<start:int,end:int,kind:int>>"


# Matches are worked through in slices of this many, as each step copies what its slice has found.
SLICE = 200


def let(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often it is named."""
    return F.get(F.transform(F.array(value), use), 0)


def scan(items: Column, start: Column, pass_on, work) -> Column:
    """Work through ``items`` in order, in time that grows with their number.

    ``pass_on(state, slice)`` gives the state after a slice, beginning with ``start``; and
    ``work(slice, before, after)`` gives the array of results of one, from the states around it.
    """

    def cut(items: Column) -> Column:
        last = F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / SLICE).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * SLICE + 1, SLICE))

    def run(slices: Column) -> Column:
        states = F.aggregate(
            slices, F.array(start), lambda done, own: F.concat(done, F.array(pass_on(F.element_at(done, -1), own)))
        )
        return let(states, lambda states: F.flatten(F.transform(
            slices, lambda own, i: work(own, F.get(states, i), F.get(states, i + 1))
        )))

    return let(items, lambda items: let(cut(items), run))


def spans(text: Column, pattern: str, kind: str, maybe: Column, keep=None) -> Column:
    """Spans of all matches in code points; ``keep`` tells by a match's text whether it stays.

    ``maybe`` is a cheap test that every text with a match passes.
    """
    pieces = F.zip_with(  # what lies before each match, and the match
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, match: F.struct(
            F.length(gap).alias("gap"),
            F.length(match).alias("size"),
            (keep(match) if keep else F.lit(True)).alias("keep"),
        ),
    )

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + piece["gap"]
        end = begin + piece["size"]
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind"))
        found = F.when(piece["keep"], F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def locate(own: Column, before: Column, _: Column) -> Column:
        start = F.struct(before.alias("at"), F.array().cast(SPAN).alias("found"))
        return F.aggregate(own, start, step, lambda done: done["found"])

    def end(before: Column, own: Column) -> Column:
        return F.aggregate(own, before, lambda at, piece: at + piece["gap"] + piece["size"])

    matches = F.filter(pieces, lambda piece: piece["size"].isNotNull())
    return F.when(maybe, scan(matches, F.lit(0), end, locate)).otherwise(F.array().cast(SPAN))


def value_length(pattern: str):
    return lambda match: F.length(F.regexp_extract(match, pattern, 2))


def has_any(text: Column, words: tuple[str, ...]) -> Column:
    found = F.lit(False)
    for word in words:
        found = found | F.contains(text, F.lit(word))
    return found


def linked(parts: Column, reach: int, forwards: bool) -> Column:
    """Mark each part that has its complement at most ``reach`` characters before it (or after).

    A secret's complement is an identifier, and that of identifiers and endpoints is a secret.
    Parts are in order of position, so one pass that remembers the last of either joins them.
    """
    far = -(1 << 30) if forwards else 1 << 30
    further = F.greatest if forwards else F.least

    def is_secret(part: Column) -> Column:
        return part["kind"].isin(KINDS.index("assign"), KINDS.index("hex"), KINDS.index("secret"))

    def is_identifier(part: Column) -> Column:
        return part["kind"].isin(KINDS.index("access"), KINDS.index("identifier"))

    def see(last: Column, part: Column) -> Column:
        """The furthest edge of a secret and of an identifier so far."""
        edge = part["end"] if forwards else part["start"]
        return F.struct(
            F.when(is_secret(part), further(last["secret"], edge)).otherwise(last["secret"]).alias("secret"),
            F.when(is_identifier(part), further(last["identifier"], edge))
            .otherwise(last["identifier"]).alias("identifier"),
        )

    def step(done: Column, part: Column) -> Column:
        other = F.when(is_secret(part), done["last"]["identifier"]).otherwise(done["last"]["secret"])
        near = part["start"] - other <= reach if forwards else other - part["end"] <= reach
        return F.struct(
            see(done["last"], part).alias("last"),
            F.concat(done["parts"], F.array(F.struct(
                part["start"].alias("start"), part["end"].alias("end"), part["kind"].alias("kind"),
                (part["linked"] | near).alias("linked"),
            ))).alias("parts"),
        )

    def mark(own: Column, before: Column, _: Column) -> Column:
        none = F.array().cast("array<struct<start:int,end:int,kind:int,linked:boolean>>")
        return F.aggregate(own, F.struct(before.alias("last"), none.alias("parts")), step, lambda done: done["parts"])

    start = F.struct(F.lit(far).alias("secret"), F.lit(far).alias("identifier"))
    return scan(parts, start, lambda last, own: F.aggregate(own, last, see), mark)


def find_secrets(documents: DataFrame, reach: int = 200, name: str = "secrets") -> DataFrame:
    """Add the column ``name``: (start, end, kind) of every secret, by start and kind, in code points.

    Kinds are places in ``KINDS``.  The three strong ones are always reported.  Short assigned values,
    account names and service addresses say little alone; they are reported where their complement
    stands within ``reach`` characters: a secret near an identifier, an identifier or endpoint near a
    secret.  Null and empty texts have no secrets.  A column of that name is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lower = F.lower(text)
    assigned = has_any(lower, ("passw", "secret", "token", "api_key", "apikey"))
    named = has_any(lower, ("user", "login", "client", "account", "access"))
    length = value_length(ASSIGN)
    parts = F.concat(
        spans(text, ASSIGN, "assign", assigned, lambda match: length(match) >= 12),
        spans(text, ACCESS, "access", F.contains(text, F.lit("AKIA"))),
        spans(text, HEX, "hex", text.rlike("(?<![0-9a-f])" + HEX)),
        spans(text, ASSIGN, "secret", assigned, lambda match: length(match) < 12),
        spans(text, IDENTIFIER, "identifier", named),
        spans(text, ENDPOINT, "endpoint", F.contains(text, F.lit("://"))),
    )
    kept = F.struct(*[F.col(f"`{column}`") for column in documents.columns if column != name])
    rows = documents.select(kept.alias("row"), parts.alias("parts"))
    parts = F.transform(F.array_sort("parts"), lambda part: F.struct(
        part["start"].alias("start"), part["end"].alias("end"), part["kind"].alias("kind"),
        F.lit(False).alias("linked"),
    ))
    both_ways = F.reverse(linked(F.reverse(linked(parts, reach, True)), reach, False))
    reported = F.filter(both_ways, lambda part: part["linked"] | (part["kind"] < len(BASE)))
    found = F.transform(reported, lambda part: F.struct(
        part["start"].alias("start"), part["end"].alias("end"), part["kind"].alias("kind")
    ))
    return rows.select("row.*", found.alias(name))


def listed(found: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(found, lambda span: F.concat_ws(
        ":", F.element_at(names, span["kind"] + 1), span["start"], span["end"])), ",")


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Put ``mask`` in place of every secret in ``text``; texts without secrets stay as they are."""
    columns = [F.col(f"document.`{name}`").alias(name) for name in documents.columns]
    found = find_secrets(documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), "text"))

    def end(at: Column, own: Column) -> Column:
        return F.greatest(at, F.array_max(F.transform(own, lambda span: span["end"])))

    def write(own: Column, before: Column, after: Column) -> Column:
        """What lies between the slice's secrets, and masks, as parts of a text."""

        def step(part: Column):
            def add(done: Column, span: Column) -> Column:
                gap = F.substring(part, done["at"] - before + 1, span["start"] - done["at"])
                fresh = span["start"] >= done["at"]  # else it overlaps one that is masked already
                return F.struct(
                    F.greatest(done["at"], span["end"]).alias("at"),
                    F.when(fresh, F.concat(done["texts"], F.array(gap, F.lit(mask)))).otherwise(done["texts"]).alias("texts"),
                )

            return add

        start = F.struct(before.alias("at"), F.array().cast("array<string>").alias("texts"))
        part = F.array(F.substring(F.col("text"), before + 1, after - before))  # cut out once for the whole slice
        return F.flatten(F.transform(part, lambda own_text: F.aggregate(own, start, step(own_text), lambda done: done["texts"])))

    last = F.array_max(F.transform("secrets", lambda span: span["end"]))
    rest = F.substring(F.col("text"), last + 1, F.length("text"))
    masked = F.concat(F.array_join(scan(F.col("secrets"), F.lit(0), end, write), ""), rest)
    text = F.when(F.size("secrets") > 0, masked).otherwise(F.col("text")).alias("text")
    return found.select(*[text if name == "text" else column for name, column in zip(documents.columns, columns)])


def scan_documents(documents: DataFrame) -> DataFrame:
    """Count the strong secrets of every document and list all that are reported."""

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == KINDS.index(kind))).cast("long")

    strong = F.filter("secrets", lambda span: span["kind"] < len(BASE))
    return find_secrets(documents.select("doc_id", "text")).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(listed(strong).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
