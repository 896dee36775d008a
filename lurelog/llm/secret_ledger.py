"""Secret scanning over every version of every file, each text read once.

A text is addressed by its SHA-256, however many paths or versions hold it.
The ledger, a Parquet table that only grows, says for each address which
rules (by name and version) have read it and what they found. A run scans the
texts that some current rule has not read yet, with those rules alone, appends
the result and joins the findings back to all paths. Raising a rule's version
makes the next run apply just that rule to everything.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelog.sources.work import read_if_present

FINDING = "array<struct<rule: string, order: int, start: int, end: int>>"
LEDGER = f"blob binary, rules array<string>, findings {FINDING}"


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has ``min_chars`` or more
    characters; a text without any of ``needs`` cannot match."""

    name: str
    pattern: str
    min_chars: int
    group: int = 0
    flags: int = re.ASCII
    needs: tuple[str, ...] = ()
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        group=2,
        flags=re.ASCII | re.IGNORECASE,
        needs=(":", "="),
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18, needs=("AKIA",)),
    SecretRule("hex", r"[0-9a-f]{16,}", 16),
)
RULES = (
    *BASE_RULES,
    # Up to the END line, whatever stands between: headers, or line breaks
    # escaped as in JSON. A key cut off before that line ends with its base64.
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
        r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z ]*PRIVATE KEY-----|(?:(?:Proc-Type|DEK-Info):[^\n\\]*|\\+[nr/]|[A-Za-z0-9+/=\s])*)",
        27,
        needs=("-----BEGIN ",),
        version=2,
    ),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40, needs=("eyJ",)),
    SecretRule("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]{1,256}:[^\s/:@]{1,256}@", 10, needs=("://",)),
)


def scan_text(text: str, rules: list[tuple[int, SecretRule]]) -> list[tuple[str, int, int, int]]:
    """``(rule, order, start, end)`` of all findings by start, then order;
    positions count code points and the end is exclusive."""
    found = []
    for order, rule in rules:
        if rule.needs and not any(part in text for part in rule.needs):
            continue
        for m in re.compile(rule.pattern, rule.flags).finditer(text):
            if m.end(rule.group) - m.start(rule.group) >= rule.min_chars:
                found.append((rule.name, order, m.start(), m.end()))
    return sorted(found, key=lambda f: (f[2], f[1]))


def _scanner(rules: tuple[SecretRule, ...]):
    by_key = {rule.key: (order, rule) for order, rule in enumerate(rules)}

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["findings"] = [
                [dict(zip(("rule", "order", "start", "end"), f, strict=True)) for f in scan_text(text, [by_key[k] for k in keys])]
                for text, keys in zip(frame["text"], frame["rules"], strict=True)
            ]
            yield frame[["blob", "rules", "findings"]]

    return run


def address(text: str = "text") -> Column:
    """The address of a text; a null text has none."""
    return F.unhex(F.sha2(F.col(text), 256))


def update_ledger(versions: DataFrame, ledger_dir: str, rules: tuple[SecretRule, ...] = RULES) -> None:
    """Scans what ``versions.text`` holds that the ledger has not seen.

    A run that fails leaves the ledger as it was or with whole extra rows, so
    it can simply be repeated. Null texts are skipped, copies scanned once.
    """
    blobs = versions.filter("text is not null").select(address().alias("blob"), "text").groupBy("blob").agg(F.first("text").alias("text"))
    wanted = F.array(*(F.lit(rule.key) for rule in rules))
    ledger = read_if_present(versions.sparkSession, ledger_dir, LEDGER)
    if ledger is None:
        todo = blobs.select("blob", "text", wanted.alias("rules"))
    else:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("seen"))
        none = F.array().cast("array<string>")
        todo = blobs.join(seen, "blob", "left").select("blob", "text", F.array_except(wanted, F.coalesce("seen", none)).alias("rules"))
        todo = todo.filter(F.size("rules") > 0)
    todo.mapInPandas(_scanner(rules), LEDGER).write.mode("append").parquet(ledger_dir)


def find_secrets(versions: DataFrame, ledger_dir: str, keep: list[str], rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """The columns ``keep`` of every row of ``versions`` with ``findings``,
    those of the current rule versions by start, then rule order.

    The ledger is brought up to date first. A row whose text is null, empty
    or clean has an empty array. Columns other than ``text`` and ``keep`` are
    ignored, whatever their names.
    """
    update_ledger(versions, ledger_dir, rules)
    order = F.create_map(*(part for i, rule in enumerate(rules) for part in (F.lit(rule.name), F.lit(i))))
    keys = F.create_map(*(part for rule in rules for part in (F.lit(rule.name), F.lit(rule.key))))
    current = F.array(*(F.lit(rule.key) for rule in rules))
    ledger = (
        versions.sparkSession.read.schema(LEDGER)
        .parquet(ledger_dir)
        .filter(F.arrays_overlap("rules", current))
        # A row names the rule versions that made its findings.
        .select("blob", F.filter("findings", lambda f: F.array_contains("rules", keys[f["rule"]])).alias("findings"))
        .groupBy("blob")
        .agg(F.flatten(F.collect_set("findings")).alias("all"))
        .filter(F.size("all") > 0)
        .select(
            "blob",
            F.transform(
                F.array_sort(F.array_distinct(F.transform("all", lambda f: F.struct(f["start"].alias("start"), order[f["rule"]].alias("order"), f["end"].alias("end"), f["rule"].alias("rule"))))),
                lambda f: F.struct(f["rule"].alias("rule"), f["start"].alias("start"), f["end"].alias("end")),
            ).alias("found"),
        )
    )
    rows = versions.select(*(F.col(c).alias(f"_{c}") for c in keep), address().alias("blob"))
    none = F.array().cast("array<struct<rule: string, start: int, end: int>>")
    return rows.join(ledger, "blob", "left").select(*(F.col(f"_{c}").alias(c) for c in keep), F.coalesce("found", none).alias("findings"))


def masked(text: Column, findings: Column, mask: str = "[secret]") -> Column:
    """``text`` with every stretch covered by findings replaced by ``mask``.

    ``findings`` are in order of start; overlapping ones become one mask.
    """
    state = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(s: Column, f: Column) -> Column:
        between = F.when(f["start"] >= s["at"], F.concat(s["done"], F.substring(text, s["at"] + 1, f["start"] - s["at"]), F.lit(mask)))
        return F.struct(between.otherwise(s["done"]).alias("done"), F.greatest(s["at"], f["end"]).alias("at"))

    whole = F.aggregate(findings, state, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(findings) > 0, whole).otherwise(text)
