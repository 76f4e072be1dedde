"""Quality rules kept as a ledger: measure once, decide later, compare policies cheaply.

Every rule is evaluated once per text. The ledger keeps the measurements and one bit per
failed rule; a policy is a named set of rules, so applying or changing one is a bitwise
AND over the ledger, and the effect of leaving a rule out comes from one aggregation.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import per_text, quoted, with_fields

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_word_like")

# Rules by bit, as conditions on the measurements that hold when a text fails.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "few_real_words": "10 * n_word_like < 7 * n_words",
}
BITS = {name: 1 << bit for bit, name in enumerate(RULES)}

# Versions of the policy; add a version rather than changing one that was applied.
BASE = ("too_few_words", "repeated_phrases")
POLICIES = {
    "base": BASE,
    "prose-1": (*BASE, "odd_word_length", "many_symbols", "repeated_lines", "few_real_words"),
}


def repeat_words(words: list[str]) -> int:
    """Words covered by three-word windows that occur at least twice in ``words``."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def measure(text: str) -> dict:
    """The measurements of one text, as in ``MEASURES``."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": len(SYMBOL.findall(text)), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": repeat_words(words), "n_lines": len(lines),
            "n_word_like": sum(any(map(str.isalpha, w)) for w in words)}


def _failures() -> Column:
    bits = F.lit(0)
    for name, condition in RULES.items():
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(BITS[name])).otherwise(0))
    return bits


def rule_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measurements of each whole text and ``failed_rules``, a bit mask.

    Null counts as an empty text: no words, no lines, and the rule on few words fails.
    """
    kind = pa.struct([(name, pa.int64()) for name in MEASURES])

    def make() -> Callable[[list[str]], pa.Array]:
        return lambda texts: pa.array([measure(t) for t in texts], type=kind)

    found = per_text(make, kind, ", ".join(f"{name} bigint" for name in MEASURES))
    measured = with_fields(docs, found(F.col(quoted(text_col))), list(MEASURES))
    return measured.withColumn("failed_rules", _failures())


def policy_mask(policy: str) -> int:
    return sum(BITS[name] for name in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes every rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that only this rule drops.

    Equal masks are counted first, so at most one row per mask is looked at again.
    """
    mask = F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy)))
    counts = ledger.groupBy(mask.alias("mask")).agg(F.count(F.lit(1)).alias("texts"))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(BITS[name]).alias("bit"))
                                for name in POLICIES[policy]])).alias("r")
    fails = F.col("mask").bitwiseAND(F.col("r.bit")) != 0
    alone = F.col("mask") == F.col("r.bit")
    return (counts.select("mask", "texts", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(fails, F.col("texts"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(alone, F.col("texts"))), F.lit(0)).alias("only_by_this")))
