"""Incrementally scan all file versions for credentials, deduplicating by content.

A version's text is a *blob*, keyed by its digest. A ledger records which rule versions have
scanned each blob, along with their findings. A run scans only the (blob, rule) pairs missing from
the ledger, and joins the findings back to all rows with that digest. The ledger stores offsets,
never the secrets themselves. Only built-in column expressions are used.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from flowlantern.llm.columns import (
    content_digest,
    let,
    packed,
    unpack_columns,
    text_or_empty,
    join_texts_by_digest,
)
from flowlantern.operators.relational import join_lookup_table
from flowlantern.runtime import Workspace, materialize_columnar
from flowlantern.sources.folders import iter_complete_versions, new_version

LEDGER_SCHEMA = (
    "digest binary, rules array<string>, "
    "findings array<struct<rule: string, start: int, end: int, secret_start: int>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose leftmost non-overlapping matches contain secrets of one ``kind``.

    The secret is the capture ``group``, which must end where the match ends. A match whose secret
    is shorter than ``min_length`` is dropped. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """The rule's identifier in the ledger, which changes whenever the rule does."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Additional credential types with publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "service_token", r"gh[oprsu]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"
    ),
    SecretRule("bearer", r"Bearer\x20+([A-Za-z0-9._~+/=-]{20,})", group=1),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]{3,}+)(?=@)", group=1),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def _prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of a non-empty array in O(log n) passes."""

    def add_shifted(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - stride)))

    def run_passes(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), ceil(log2(size(values)))), values, add_shifted
        )

    return let(numbers, run_passes)


def _find_secrets(text: Column, rule: SecretRule) -> Column:
    """Locate secrets in a text that matches the rule, using cumulative gap and match lengths."""

    def to_finding(hit: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            (hit.end - length(hit.match)).alias("start"),
            hit.end.alias("end"),
            (hit.end - length(hit.secret)).alias("secret_start"),
        )

    pattern = lit(rule.pattern)
    matches, secrets = (
        regexp_extract_all(text, pattern, group) for group in (0, rule.group)
    )
    lengths = zip_with(
        split(text, pattern), matches, lambda a, b: length(a) + length(b)
    )
    hits = arrays_zip(matches, secrets, _prefix_sums(lengths))
    hits = hits.cast("array<struct<match: string, secret: string, end: int>>")
    return transform(
        F.filter(hits, lambda h: length(h.secret) >= rule.min_length), to_finding
    )


class BlobLedger:
    """Track in ``folder`` which rules have scanned which blobs. Not safe for concurrent writers.

    Each run appends one batch, which becomes visible only once it is committed. An interrupted
    run leaves the ledger unchanged, and the next run repeats its work.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self.spark = spark
        self.folder = folder
        self.rules = list(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        """Return the ``digest``, ``rules`` and ``findings`` of each blob scanned in each run."""
        if batch_paths := list(iter_complete_versions(self.spark, self.folder)):
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(*batch_paths)
        no_entries = array().cast(f"array<struct<{LEDGER_SCHEMA}>>")
        return self.spark.range(0).select(inline(no_entries)).filter(lit(False))

    def unseen(self, versions: DataFrame) -> DataFrame:
        """Return the ``digest`` and pending ``rules`` of each blob that still needs scanning."""
        blobs = versions.select(
            content_digest(text_or_empty()).alias("digest")
        ).distinct()
        scanned = (
            self.entries().groupBy("digest").agg(collect_list("rules").alias("seen"))
        )
        pending = array_except(self._versions(), coalesce(flatten("seen"), array()))
        blob_rules = blobs.join(scanned, "digest", "left").select(
            "digest", pending.alias("rules")
        )
        return blob_rules.filter(size("rules") > 0)

    def update(self, versions: DataFrame) -> int:
        """Scan the ``unseen`` (blob, rule) pairs, record the results and return the pair count."""
        text = col("text")
        findings = [
            when(
                array_contains("rules", rule.version) & text.rlike(rule.pattern),
                _find_secrets(text, rule),
            ).otherwise(array())
            for rule in self.rules
        ]
        with Workspace(self.spark) as workspace:
            pending = workspace.keep(self.unseen(versions))
            num_pairs = pending.agg(zeroifnull(F.sum(size("rules")))).first()[0]
            if num_pairs:
                scanned = join_texts_by_digest(pending, versions).withColumn(
                    "findings", concat(*findings)
                )
                with new_version(self.spark, self.folder) as batch_path:
                    scanned.select("digest", "rules", "findings").write.parquet(
                        batch_path
                    )
        return num_pairs

    def scan(self, versions: DataFrame) -> DataFrame:
        """Update the ledger and add a ``secrets`` column to ``versions``.

        Each secret has a ``kind``, the ``start`` and exclusive ``end`` of the full match, and a
        ``secret_start``, all as zero-based code point offsets into the text. Secrets are sorted by
        start, then by rule order. Findings from other rules or earlier rule versions are excluded.
        A null or empty text has no secrets. Only ``text`` is read; paths, revisions and duplicate
        rows pass through unchanged.
        """
        self.update(versions)
        rule_rank = array_position(self._versions(), col("rule"))
        kind = get(lit([rule.kind for rule in self.rules]), rule_rank - 1)
        span = struct(kind.alias("kind"), "start", "end", "secret_start")
        sortable_span = struct("start", rule_rank, span.alias("span"))
        secrets_by_digest = materialize_columnar(
            self.entries()
            .select("digest", inline("findings"))
            .filter(rule_rank > 0)
            .groupBy("digest")
            .agg(sort_array(collect_list(sortable_span)).span.alias("secrets"))
        )
        keyed_df = packed(versions, digest=content_digest(text_or_empty()))
        joined_df = join_lookup_table(keyed_df, secrets_by_digest, ["digest"], "left")
        return unpack_columns(joined_df, secrets=coalesce("secrets", array()))

    def _versions(self) -> Column:
        return lit([rule.version for rule in self.rules])
