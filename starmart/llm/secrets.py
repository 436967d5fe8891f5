"""Secret scans with built-in functions only.

Known forms (assigned passwords and tokens, cloud access keys, long hex
strings) are matched by pattern. Other strings are judged by how random they
look: the Shannon entropy of a window that slides over them, against a limit
for their class of characters. Listed harmless forms are taken out first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "random")

#: Runs of key characters long enough for one window.
WINDOW = 20
#: Characters in which a window slides at once.
PIECE = 256
CANDIDATE = f"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Per class of characters, a pattern for the whole string and the least bits a window must reach.
CLASSES = (
    ("[0-9A-Fa-f]+", 3.0),
    ("[0-9a-z]+|[0-9A-Z]+", 3.6),
    (".+", 3.75),
)
#: Forms that look random but are no secrets: UUIDs, placeholders, dates and numbered paths.
ALLOWED = (
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    "(?i)example|sample|placeholder|changeme|redacted|0123456789|abcdefgh",
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "^[A-Za-z_-]*(/[A-Za-z_-]+)+/?[0-9]*$",
)

_SPAN = "array<struct<start:bigint,end:bigint,kind:int,found:string>>"


def _matches(text: Column, pattern: str, kind: int) -> Column:
    """Where a pattern matches, in code points: the lengths between and of the matches, summed up."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    pairs = F.zip_with(
        F.slice(between, 1, F.size(whole)), whole, lambda gap, found: F.struct(gap.alias("gap"), found.alias("found"))
    )
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPAN).alias("spans"))
    spans = F.aggregate(pairs, begin, add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPAN))


def peak_entropy(text: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits a character, of any ``window`` characters in a row.

    Null for a shorter text.
    """
    return F.array_max(F.transform(_pieces(text, window), lambda p: _peak_of_piece(p, window)))


def _pieces(text: Column, window: int) -> Column:
    """The text in pieces that hold every window between them, so that work grows with its length."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{1,{PIECE}}})).{{1,{PIECE - window + 1}}}"), F.lit(1))


def _peak_of_piece(text: Column, window: int) -> Column:
    """The highest entropy of one piece.

    The sum of c * log2(c) over the characters' counts c is kept up to date:
    each step takes out one character and puts in the next.
    """

    def weight(c: Column) -> Column:
        return F.when(c > 0, c * F.log2(F.greatest(c, F.lit(1)))).otherwise(0.0)

    def count(part: Column, char: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, char, F.lit("")))

    def gain(part: Column, char: Column) -> Column:
        held = count(part, char)
        return weight(held + 1) - weight(held)

    def step(state: Column, at: Column) -> Column:
        kept = F.substring(text, at, F.lit(window - 1))
        total = (
            state["total"]
            + gain(kept, F.substring(text, at + window - 1, F.lit(1)))
            - gain(kept, F.substring(text, at - 1, F.lit(1)))
        )
        return F.struct(total.alias("total"), F.least(state["least"], total).alias("least"))

    first = F.aggregate(
        F.sequence(F.lit(1), F.lit(window)), F.lit(0.0),
        lambda total, at: total + gain(F.substring(text, F.lit(1), at - 1), F.substring(text, at, F.lit(1))),
    )
    later = F.when(F.length(text) > window, F.sequence(F.lit(2), F.length(text) - window + 1)).otherwise(
        F.array().cast("array<int>")
    )
    least = F.aggregate(
        later, F.struct(first.alias("total"), first.alias("least")), step, lambda state: state["least"]
    )
    return F.when(F.length(text) >= window, F.log2(F.lit(float(window))) - least / window)


def _limit(found: Column) -> Column:
    """The least bits a window of the string must reach to look random; null where none can."""
    mixed = found.rlike("[0-9]") & found.rlike("[A-Za-z]")
    return F.when(mixed, F.coalesce(*(F.when(found.rlike(f"^({chars})$"), F.lit(bits)) for chars, bits in CLASSES)))


def _random_runs(text: Column, allowed: tuple[str, ...]) -> Column:
    """Runs of key characters that look random even without the ``allowed`` forms in them."""

    def without_allowed(span: Column) -> Column:
        rest = span["found"]
        for pattern in allowed:
            rest = F.regexp_replace(rest, pattern, "")
        return F.struct(span.alias("span"), rest.alias("rest"))

    def in_pieces(run: Column) -> Column:
        limit = _limit(run["rest"])
        pieces = F.when(limit.isNotNull(), _pieces(run["rest"], WINDOW)).otherwise(F.array().cast("array<string>"))
        return F.struct(run["span"].alias("span"), limit.alias("limit"), pieces.alias("pieces"))

    def looks_random(run: Column) -> Column:
        # Few different characters can't reach the limit; the first piece that does settles it.
        def reaches(piece: Column) -> Column:
            varied = F.size(F.array_distinct(F.split(piece, ""))) >= F.pow(F.lit(2.0), run["limit"])
            return F.when(varied, F.coalesce(_peak_of_piece(piece, WINDOW) >= run["limit"], F.lit(False))).otherwise(False)

        return F.exists(run["pieces"], reaches)

    # Each step is stored before the next one, which reads it many times.
    runs = F.transform(F.transform(_matches(text, CANDIDATE, 3), without_allowed), in_pieces)
    return F.transform(F.filter(runs, looks_random), lambda r: r["span"])


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED, into: str = "secrets") -> DataFrame:
    """Add a column with the secrets found in ``text``.

    Each has ``start`` and ``end`` in code points, end exclusive, ``kind`` (an
    index into ``KINDS``) and ``found``, the string itself; they are ordered by
    start. Known forms may overlap; a random-looking string is added where it
    meets none of them. A form in ``allowed`` excuses only the characters it
    matches. Null texts have none. A column already named ``into``
    is replaced, all others stay.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(
        F.filter(_matches(text, ASSIGN, 0), lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 1)) >= 6),
        _matches(text, ACCESS, 1),
        _matches(text, HEX, 2),
    )
    random = _random_runs(text, allowed)

    def apart(r: Column) -> Column:
        return ~F.exists(F.col(into)["known"], lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"]))

    found = F.col(into)
    return docs.withColumn(into, F.struct(known.alias("known"), random.alias("random"))).withColumn(
        into, F.array_sort(F.concat(found["known"], F.filter(found["random"], apart)))
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document, how many secrets of each known form it holds, and where all secrets are.

    ``base_sha256`` is the digest of the known forms' spans alone. Every row
    of ``docs`` gives one row.
    """
    found = find_secrets(docs.select("doc_id", "text")).select("doc_id", "secrets")
    by_place = F.transform("secrets", lambda s: F.struct(s["start"], s["kind"], s["end"]))
    ordered = F.transform(
        F.array_sort(by_place),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    found = found.select("doc_id", ordered.alias("secrets"))

    def held(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        held(0).alias("n_assign"),
        held(1).alias("n_access"),
        held(2).alias("n_hex"),
        F.sha2(_joined(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
        held(3).alias("n_random"),
    )


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; overlapping spans become one.

    Columns and row order stay as they are; a null text stays null.
    """

    def cut(state: Column, span: Column) -> Column:
        new = span["start"] >= state["at"]
        gap = F.substring(F.col("text"), (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(new, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"),
        )

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    rest = F.length("text")
    spans = "secrets in text"
    clean = F.aggregate(
        F.col(spans), begin, cut,
        lambda state: F.concat(state["out"], F.substring(F.col("text"), (state["at"] + 1).cast("int"), rest)),
    )
    return (
        find_secrets(docs, into=spans)
        .withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(F.col("text")))
        .select(*(F.col(f"`{c}`") for c in docs.columns))
    )
