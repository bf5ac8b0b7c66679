"""Secrets in texts, including credentials that come in several parts, by built-in functions alone.

Detectors find access identifiers, secrets and endpoints. A strong match is reported as it stands. A weak one, such
as a user name, a short password or a host, is reported only if an interval join finds its complement nearby and in
the same scope: a secret needs an identifier or an endpoint, and those need a secret. A scope ends at a blank line
or a section heading like `[profile]`.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.operators.joins import prepare_join_side
from trendloom.workspace import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
LINK_DISTANCE = 200
REDACTION_PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Detector:
    """Finds the leftmost, non-overlapping matches of `pattern`, and keeps the values in which `check` is found.

    The value is the whole match or, if the detector is `named`, what follows the name in a `name = value`.
    Every match holds one of the `signs`, which are far cheaper to look for than the pattern.
    """

    kind: str
    role: str | None
    pattern: str
    signs: tuple[str, ...] = ("",)
    named: bool = False
    check: str = ""
    strong: bool = False

    def value_of(self, match: Column) -> Column:
        return (
            F.regexp_replace(match, rf"\A\w+{_ASSIGNMENT}", "") if self.named else match
        )

    def occurs_in(self, text: Column) -> Column:
        return reduce(or_, map(text.contains, self.signs)) & text.rlike(self.pattern)


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
_VALUE = r"""[^\s"',;&]+"""
_KEY_NAME = "password|passwd|secret|token|api_?key"
_SECRET_CHAR = "[A-Za-z0-9+/_.=-]"
_OTHER_KEY_NAME = "(?<![a-z])(?:pass|passphrase|pwd|pw|pin|auth|(?<!api_)key)"
_WEAK_KEY_ASSIGNMENT = f"(?:{_KEY_NAME}){_ASSIGNMENT}(?!{_SECRET_CHAR}{{6}})|{_OTHER_KEY_NAME}{_ASSIGNMENT}"
_USER_NAME = (
    "(?<![a-z])(?:user(?:_?name|_?id)?|uid|login|account|(?:client|app|key)_?id)"
)
_HOST_NAME = "(?<![a-z])(?:host(?:name)?|server|endpoint)"
_AFTER_SCHEME_AND_LOGIN = r"(?:(?<=://)(?![^\s/@]*+@)|(?<=@)(?<=://[^\s/@]{0,256}@))"
_MIXED_CASE_AND_DIGIT = r"\A(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])"

# What credentials and their parts look like. Spans that start together are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        f"(?i)({_KEY_NAME}){_ASSIGNMENT}{_SECRET_CHAR}+",
        _ASSIGNMENT_OPERATORS,
        True,
        check=".{6}",
        strong=True,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", ("AKIA",), strong=True),
    Detector("hex", SECRET, "[0-9a-f]{24,}", strong=True),
    Detector(
        "password",
        SECRET,
        f"(?i)(?:{_WEAK_KEY_ASSIGNMENT}){_VALUE}",
        _ASSIGNMENT_OPERATORS,
        named=True,
    ),
    Detector(
        "opaque",
        SECRET,
        "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}={0,2}",
        check=_MIXED_CASE_AND_DIGIT,
    ),
    Detector(
        "url_password",
        SECRET,
        r"(?<=:)(?<=://[^\s:/@]{0,128}:)[^\s/@]++(?=@)",
        ("://",),
    ),
    Detector(
        "user",
        IDENTIFIER,
        f"(?i){_USER_NAME}{_ASSIGNMENT}{_VALUE}",
        _ASSIGNMENT_OPERATORS,
        named=True,
    ),
    Detector(
        "url_user", IDENTIFIER, r"(?<=://)[^\s:/@]++(?=(?::[^\s/@]*+)?@)", ("://",)
    ),
    Detector(
        "host",
        ENDPOINT,
        f"(?i){_HOST_NAME}{_ASSIGNMENT}{_VALUE}",
        _ASSIGNMENT_OPERATORS,
        named=True,
    ),
    Detector(
        "url_host", ENDPOINT, rf"{_AFTER_SCHEME_AND_LOGIN}[\w.-]+(?::\d+)?", ("://",)
    ),
)
SCOPE_END_DETECTOR = Detector(
    "scope_end", None, r"\n[\x20\t\r]*+(?:\n|\[[\w\x20.-]++\])", ("\n",)
)

_DOCUMENT_KEY = ["doc_id", "text_hash"]


def find_secrets(docs: DataFrame, link_distance: int = LINK_DISTANCE) -> DataFrame:
    """One row (doc_id, text_hash, kind, role, strong, start, end, match_start) per finding in whole (doc_id, text).

    Spans are in code points, end exclusive. The value begins at `start`, and the whole match, which includes the name
    that a value is assigned to, at `match_start`. Linked values do not overlap and have at most `link_distance` code
    points between them. A weak value inside a strong one is not reported. The secrets themselves are never shuffled
    or returned.

    Null and empty texts have no findings, and repeated rows count once. `text_hash` tells apart texts whose
    doc_id is shared or null. Other columns are ignored.
    """
    if link_distance < 1:
        raise ValueError(f"the link distance is at least 1, not {link_distance}")
    parts = materialize(_assign_scopes(_find_matches(docs)))
    findings = parts.filter("strong").unionByName(
        _join_weak_matches(parts, link_distance)
    )
    return findings.select(
        *_DOCUMENT_KEY, "kind", "role", "strong", "start", "end", "match_start"
    )


def redact_secrets(
    docs: DataFrame,
    link_distance: int = LINK_DISTANCE,
    placeholder: str = REDACTION_PLACEHOLDER,
    length: str | None = None,
) -> DataFrame:
    """All rows with all their columns, and with each stretch of `find_secrets` in `text` replaced by `placeholder`.

    Findings that overlap or touch are one stretch. The column named by `length`, if any, gets the new length of a
    changed text. A row without findings, also one whose text is null, stays as it is.
    """
    earlier = (
        Window.partitionBy(*_DOCUMENT_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    findings = find_secrets(docs, link_distance).withColumn(
        "covered", F.max("end").over(earlier)
    )
    opens_stretch = F.col("covered").isNull() | (F.col("start") > F.col("covered"))

    def at_openings(name: str) -> Column:
        return F.sort_array(F.collect_list(F.when(opens_stretch, F.col(name))))

    cuts = findings.groupBy(*_DOCUMENT_KEY).agg(
        at_openings("start").alias("starts"),
        F.array_append(at_openings("covered"), F.max("end")).alias("ends"),
    )
    text = F.col("docs.text")
    starts = F.col("cuts.starts")
    ends = F.col("cuts.ends")
    same_text = F.col("docs.doc_id").eqNullSafe(F.col("cuts.doc_id")) & (
        F.xxhash64(text) == F.col("cuts.text_hash")
    )
    redacted = F.array_join(_split_around_spans(text, starts, ends), placeholder)
    changed = {"text": redacted, length: F.length(redacted)}

    def result(name: str) -> Column:
        given = F.col(f"docs.`{name.replace('`', '``')}`")
        return (
            F.when(starts.isNull(), given).otherwise(changed[name]).alias(name)
            if name in changed
            else given
        )

    return (
        docs.alias("docs")
        .join(prepare_join_side(cuts).alias("cuts"), same_text, "left")
        .select(*map(result, docs.columns))
    )


def _find_matches(docs: DataFrame) -> DataFrame:
    """The (kind, role, strong, start, end, match_start) of all matches, in the texts that hold a strong one or a secret.

    No built-in function lists the places of all matches. They are the running totals of the lengths of the
    matches and of the gaps between them.
    """
    text = F.col("text")

    def measured(detector: Detector) -> Column:
        def measures(gap: Column, match: Column) -> Column:
            return F.struct(
                F.lit(detector.kind).alias("kind"),
                F.lit(detector.role).cast("string").alias("role"),
                F.lit(detector.strong).alias("strong"),
                F.length(gap).alias("gap"),
                F.length(match).alias("length"),
                F.length(detector.value_of(match)).alias("value_length"),
                detector.value_of(match).rlike(detector.check).alias("passes"),
            )

        gaps = F.split(text, detector.pattern)
        matches = F.regexp_extract_all(text, F.lit(detector.pattern), 0)
        return F.when(
            detector.occurs_in(text), F.zip_with(gaps, matches, measures)
        ).otherwise(F.array())

    is_suspect = reduce(
        or_,
        (
            each.occurs_in(text)
            for each in DETECTORS
            if each.strong or each.role == SECRET
        ),
    )
    steps = (
        docs.filter(is_suspect)
        .select("doc_id", F.xxhash64(text).alias("text_hash"), "text")
        .select(
            *_DOCUMENT_KEY,
            F.posexplode(
                F.concat(*map(measured, (*DETECTORS, SCOPE_END_DETECTOR)))
            ).alias("number", "step"),
        )
        .select(*_DOCUMENT_KEY, "number", "step.*")
        .filter(F.col("length").isNotNull())
        .distinct()
        .repartition(*_DOCUMENT_KEY)
    )
    so_far = (
        Window.partitionBy(*_DOCUMENT_KEY, "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = steps.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(so_far).cast("int")
    ).filter("passes")
    start = F.col("end") - F.col("value_length")
    match_start = F.col("end") - F.col("length")
    span = start.alias("start"), "end", match_start.alias("match_start")
    return placed.select(*_DOCUMENT_KEY, "kind", "role", "strong", *span)


def _assign_scopes(matches: DataFrame) -> DataFrame:
    """The parts with the number of their `scope`, without the weak ones that lie inside a strong one."""
    order = Window.partitionBy(*_DOCUMENT_KEY).orderBy(
        "start", F.desc("strong"), "kind"
    )
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    ends_scope = F.col("kind") == SCOPE_END_DETECTOR.kind
    strong_until = F.max(F.when(F.col("strong"), F.col("end")).otherwise(0)).over(
        so_far
    )
    numbered = matches.withColumns(
        {"scope": F.count_if(ends_scope).over(so_far), "strong_until": strong_until}
    )
    return numbered.filter(~ends_scope & F.expr("strong OR end > strong_until")).drop(
        "strong_until"
    )


def _join_weak_matches(parts: DataFrame, link_distance: int) -> DataFrame:
    """The interval join. Its key includes a stretch of `link_distance` code points, which holds only a few parts."""

    def stretch(place: Column) -> Column:
        return F.floor(place / link_distance)

    start, end = F.col("start"), F.col("end")
    within_reach = F.sequence(
        stretch(start - link_distance), stretch(end + link_distance)
    )
    weak = parts.filter(~F.col("strong")).withColumn("stretch", F.explode(within_reach))
    others = parts.withColumn(
        "stretch", F.explode(F.array_distinct(F.array(stretch(start), stretch(end))))
    )
    complements = F.expr(f"""
        weak.doc_id <=> other.doc_id AND weak.text_hash = other.text_hash
        AND weak.scope = other.scope AND weak.stretch = other.stretch
        AND (weak.role = '{SECRET}') != (other.role = '{SECRET}')
        AND greatest(other.start - weak.end, weak.start - other.end) BETWEEN 0 AND {link_distance}
        """)
    return (
        weak.alias("weak")
        .join(others.alias("other"), complements, "left_semi")
        .drop("stretch")
        .distinct()
    )


def _split_around_spans(text: Column, starts: Column, ends: Column) -> Column:
    """The pieces of a text before, between and after some stretches.

    They are cut from its UTF-32 form, where a place is found at once instead of by a scan from the beginning.
    """

    def pieces(wide: Column) -> Column:
        def piece(first: Column, stop: Column) -> Column:
            # The decoder swallows one leading byte order mark, so it is given one that is not the text's.
            marked = F.concat(
                F.lit(b"\x00\x00\xfe\xff"),
                F.substr(wide, 4 * first + 1, 4 * (stop - first)),
            )
            return F.decode(marked, "UTF-32")

        return F.zip_with(
            F.array_prepend(ends, 0), F.array_append(starts, F.length(text)), piece
        )

    return F.transform(F.array(F.encode(text, "UTF-32")), pieces)[0]
