"""Incremental secret scanning over every version of every file, in pure Spark SQL.

Each text is keyed by its SHA-256 and each rule by a hash of its definition. The ledger records the
matched spans for every (text, rule) pair, including pairs with no matches. A text is therefore scanned
once however many paths and versions contain it, and adding or editing a rule reruns only that rule.
"""

import codecs
import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    inline,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from moodatlas.functions.sql import named_without_pushdown, named, over, quoted
from moodatlas.llm.frames import pack_row
from moodatlas.operators.joins import LookupTable
from moodatlas.sources.folders import Folder

_SPANS_TYPE = "array<struct<start: int, end: int, secret_start: int>>"
_FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int, secret_start: int>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds leftmost, non-overlapping matches of the Java regex ``pattern``.

    The pattern must never match the empty string. The secret is the capture ``group``, which must end
    where the match ends. A match whose secret is shorter than ``min_length`` consumes its input but
    is discarded.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash that changes whenever the rule definition or the stored span schema changes."""
        return hashlib.sha256(repr((*astuple(self), _SPANS_TYPE)).encode()).hexdigest()[
            :16
        ]


# Credential assignments, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# The base rules plus the published formats of PEM private keys, JSON web tokens, prefixed service
# tokens and passwords embedded in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule(
        "service_token",
        r"[gsx](?<!\w.)(?:(?<=g)h[oprsu]_|(?<=s)k_live_|(?<=x)ox[abpr]-)[A-Za-z0-9-]{20,}",
    ),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@\[\]]{6,}+)(?=@)", group=1),
)


class SecretLedger:
    """An append-only Parquet dataset with one row per scanned ``blob`` and ``rule_version``.

    It stores offsets, never the secrets themselves. Each row is self-contained, so after a failed run
    the next one scans only the missing pairs.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        if not rules:
            raise ValueError("A scan needs at least one rule.")
        self.spark = spark
        self.path = str(path)
        self.rules = tuple(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        """Return all ledger entries, with columns ``blob``, ``rule_version`` and ``spans``."""
        if self._is_new():
            return self.spark.sql(
                f"SELECT X'' blob, '' rule_version, CAST(NULL AS {_SPANS_TYPE}) spans LIMIT 0"
            )
        return self.spark.read.schema(
            f"blob binary, rule_version string, spans {_SPANS_TYPE}"
        ).parquet(self.path)

    def scan(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Scan ``df`` incrementally, update the ledger and return ``df`` with a ``findings`` column.

        ``findings`` lists each match's ``kind``, ``start`` and exclusive ``end`` as zero-based code point
        offsets, sorted by start and then by rule order. A match includes its context, such as the
        variable name in an assignment; the secret itself spans ``secret_start`` to ``end``.

        The list is empty for clean, empty or null text. Other columns, such as a path or commit, pass
        through under any name and may contain nulls or duplicates. Texts are never truncated, and an
        empty input gives an empty result.
        """
        hashed_df = df.select(
            pack_row(df, "findings"), *named(text=f"coalesce({quoted(text_col)}, '')")
        ).select("*", named_without_pushdown(blob="unhex(sha2(text, 256))"))
        self._scan_unseen(hashed_df.select("blob", "text")).write.mode(
            "append"
        ).parquet(self.path)
        joined_df = LookupTable(self._findings()).join(
            hashed_df.select("row", "blob"), "blob", "left"
        )
        return joined_df.select(
            "row.*",
            *named(findings=f"coalesce(findings, CAST(array() AS {_FINDINGS_TYPE}))"),
        )

    def redact(
        self,
        df: DataFrame,
        text_col: str = "text",
        length: str | None = None,
        mask: str = "[REDACTED]",
    ) -> DataFrame:
        """Return ``df`` with each secret, or group of overlapping secrets, replaced by ``mask``.

        Rows without findings are unchanged. In redacted rows, the column named by ``length`` is recomputed.
        """
        scanned_df = self.scan(df.select(pack_row(df), *named(text=quoted(text_col))))
        redacted_row = col("row").withField(quoted(text_col), col("masked"))
        if length in df.columns:
            redacted_row = redacted_row.withField(
                quoted(length), F.length("masked").cast(df.schema[length].dataType)
            )
        return (
            scanned_df.withColumn(
                "masked", when(size("findings") > 0, _mask_secrets(mask))
            )
            .select(
                when(isnull("masked"), col("row")).otherwise(redacted_row).alias("row")
            )
            .select("row.*")
        )

    def _scan_unseen(self, blobs_df: DataFrame) -> DataFrame:
        """Compute the missing ledger rows. Texts are shuffled only once, after map-side deduplication.

        If only a few blobs need scanning, they are selected by hash first so no other text is shuffled.
        """
        seen_df = (
            self._current()
            .groupBy("blob")
            .agg(*named(seen="collect_set(rule_version)"))
        )
        rule_versions = lit([rule.version for rule in self.rules])
        unseen_versions = coalesce(array_except(rule_versions, "seen"), rule_versions)

        def filter_pending(df: DataFrame) -> DataFrame:
            joined_df = df.dropDuplicates(["blob"]).join(seen_df, "blob", "left")
            return joined_df.select(*df.columns, unseen_versions.alias("unseen")).where(
                "size(unseen) > 0"
            )

        pending_lookup = (
            None
            if self._is_new()
            else LookupTable(filter_pending(blobs_df.select("blob")))
        )
        if pending_lookup and pending_lookup.is_small:
            pending_df = pending_lookup.join(blobs_df, "blob").dropDuplicates(["blob"])
        else:
            pending_df = filter_pending(blobs_df)
        scanned_df = pending_df.select(
            "blob", inline(array_compact(array(*map(_scan_if_unseen, self.rules))))
        )
        # Spark's regex functions don't return match offsets, so derive them from a running sum of lengths.
        end_expr = f"int(sum(step.gap + step.length) {over(['blob', 'rule_version'], 'place')})"
        span_expr = "struct(`end` - step.length AS start, `end`, `end` - step.secret AS secret_start)"
        return (
            scanned_df.select(
                "blob", "rule_version", posexplode_outer("steps").alias("place", "step")
            )
            .select("*", *named(end=end_expr))
            .groupBy("blob", "rule_version")
            .agg(*named(spans=f"collect_list({span_expr}) FILTER (WHERE step.kept)"))
        )

    def _is_new(self) -> bool:
        return not Folder(self.spark, self.path).count("part-*")

    def _current(self) -> DataFrame:
        return self.entries().where(
            col("rule_version").isin([rule.version for rule in self.rules])
        )

    def _findings(self) -> DataFrame:
        """Return the sorted ``findings`` for each blob with at least one match under the current rules."""
        rule_index = array_position(
            lit([rule.version for rule in self.rules]), col("rule_version")
        ).cast("int")
        kind = element_at(lit([rule.kind for rule in self.rules]), rule_index)
        finding_expr = "struct(kind, start, `end`, secret_start) AS finding"
        return (
            self._current()
            .select(
                "blob", rule_index.alias("rule"), kind.alias("kind"), inline("spans")
            )
            .groupBy("blob")
            .agg(
                *named(
                    findings=f"sort_array(collect_set(struct(start, rule, {finding_expr}))).finding"
                )
            )
        )


def _mask_secrets(mask: str) -> Column:
    """Return the ``text`` column with the secrets listed in ``findings`` replaced by ``mask``."""

    def apply_mask(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            byte_slice = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")

        # With starts and ends sorted independently, non-secret text lies wherever an end precedes the next start.
        starts = array_append(
            sort_array("findings.secret_start"), (F.length(utf32_bytes) / 4).cast("int")
        )
        ends = array_prepend(sort_array("findings.end"), 0)
        return array_join(
            zip_with(ends, starts, lambda a, b: when(a <= b, decode_slice(a, b))), mask
        )

    # Slicing a string by code point scans it from the start; fixed-width UTF-32 allows random access.
    return transform(array(encode("text", "UTF-32")), apply_mask)[0]


def _scan_if_unseen(rule: Rule) -> Column:
    """Apply ``rule`` to ``text`` if its version is listed in ``unseen``, otherwise return null.

    For each match, record the lengths of the preceding gap, the match and the secret, and whether
    the secret meets ``min_length``.
    """
    pattern = lit(rule.pattern)

    def measure_matches(matches: Column) -> Column:
        secrets = (
            regexp_extract_all("text", pattern, rule.group) if rule.group else matches
        )
        gaps = F.slice(split("text", pattern), 1, size(matches))
        lengths = transform(
            arrays_zip(
                gaps.alias("gap"), matches.alias("match"), secrets.alias("value")
            ),
            lambda entry: struct(
                F.length(entry["gap"]).alias("gap"),
                F.length(entry["match"]).alias("length"),
                F.length(entry["value"]).alias("secret"),
                (F.length(entry["value"]) >= rule.min_length).alias("kept"),
            ),
        )
        return when(size(matches) > 0, lengths)

    match_lengths = transform(
        array(regexp_extract_all("text", pattern, 0)), measure_matches
    )[0]
    result = struct(
        lit(rule.version).alias("rule_version"), match_lengths.alias("steps")
    )
    return when(array_contains("unseen", rule.version), result)
