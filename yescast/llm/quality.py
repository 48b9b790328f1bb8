"""Score text quality with weak supervision, using only Spark SQL expressions.

Rules act as labelling functions: each votes good or bad on a document's metrics, or abstains. Expectation-maximisation
then estimates, without labels, each rule's vote distribution on good and bad documents (Dawid and Skene, 1979).
Documents are filtered on their posterior probability of being good, so a single bad vote is not a veto.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yescast.functions.sql_text import quoted
from yescast.runtime import reliable_checkpoint

BAD, ABSTAIN, GOOD = VOTES = (-1, 0, 1)

# Hard thresholds that apply regardless of the votes.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# The model is fitted on one count per combination of votes, of which there are at most 3 ** MAX_RULES.
MAX_RULES = 12

# The most common function words in English, German, Spanish and French.
FUNCTION_WORDS = """
    the of and to a in is that it for was on with as be by
    der die und den von zu das mit sich des auf ist nicht
    de la que el en y los las se del un por con
    le et les du une est pour dans
""".split()

# A plain word consists of letters (only the first may be uppercase) and ordinary punctuation. Symbols, all-caps text
# and punctuation runs occur only in irregular words, so those are extracted in one pass and only they are searched.
_PLAIN_WORD_PATTERN = r'[("]?+\p{L}[a-z]*+[\p{Ll}\p{Lo}\p{M}\x27-]*+[)"]?+[.,;:!?]?+"?+'
_NEXT_IRREGULAR_WORD_PATTERN = rf"\G\s*+(?:{_PLAIN_WORD_PATTERN}(?:\s++|\z))*+(\S*+)"

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_function_words",
    "n_plain_words",
    "n_shouted_words",
    "n_stutters",
    "n_mark_runs",
)


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by two SQL predicates on the metrics. It abstains if neither holds."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return F.expr(
            f"CASE WHEN {self.bad} THEN {BAD} WHEN {self.good} THEN {GOOD} ELSE {ABSTAIN} END"
        )


RULES = (
    Rule(
        "plain_words",
        bad="n_plain_words < 0.6 * n_words",
        good="n_plain_words > 0.85 * n_words",
    ),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("symbol_characters", bad="n_symbols > 0.04 * word_chars"),
    Rule("shouting", bad="n_shouted_words > 0.3 * n_words"),
    Rule("runs_of_marks", bad="n_mark_runs > 0.1 * n_words"),
    Rule("stutter", bad="n_stutters > 0.2 * n_words"),
    Rule(
        "repeated_phrases", bad=f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    ),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("word_length", bad="word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule(
        "variety",
        bad="n_distinct_words < pow(n_words, 0.7)",
        good="n_distinct_words > pow(n_words, 0.85)",
    ),
    Rule(
        "function_words",
        bad="n_words >= 50 AND n_function_words < 2",
        good="n_function_words >= 4",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's vote probabilities conditional on the class."""

    rules: tuple[Rule, ...]
    good_share: float
    if_good: tuple[dict[int, float], ...]
    if_bad: tuple[dict[int, float], ...]

    @classmethod
    def presumed(cls, rules: Sequence[Rule]) -> LabelModel:
        """Return the prior model, which assumes most documents are good and rules are better than random."""
        two_sided = ((0.02, 0.28, 0.7), (0.4, 0.35, 0.25))
        one_sided = ((0.02, 0.97, 0.01), (0.3, 0.69, 0.01))
        priors = [one_sided if rule.good == "false" else two_sided for rule in rules]
        if_good, if_bad = (
            tuple(dict(zip(VOTES, prior[i], strict=True)) for prior in priors)
            for i in (0, 1)
        )
        return cls(tuple(rules), 0.8, if_good, if_bad)

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        accuracies = {}
        for rule, if_good, if_bad in zip(
            self.rules, self.if_good, self.if_bad, strict=True
        ):
            p_correct = (
                self.good_share * if_good[GOOD] + (1 - self.good_share) * if_bad[BAD]
            )
            p_incorrect = (
                self.good_share * if_good[BAD] + (1 - self.good_share) * if_bad[GOOD]
            )
            accuracies[rule.name] = p_correct / (p_correct + p_incorrect)
        return accuracies

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        log_odds = self._prior_log_odds() + sum(
            self._evidence(i, vote) for i, vote in enumerate(votes)
        )
        return 1 / (1 + math.exp(-log_odds))

    def posterior_column(self, votes: Column) -> Column:
        """Build the ``posterior`` expression for a column of vote arrays."""
        log_odds = F.lit(self._prior_log_odds())
        for i in range(len(self.rules)):
            log_odds += F.lit([self._evidence(i, vote) for vote in VOTES])[
                votes[i] - BAD
            ]
        return 1 / (1 + F.exp(-log_odds))

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self, rule_idx: int, vote: int) -> float:
        return math.log(self.if_good[rule_idx][vote] / self.if_bad[rule_idx][vote])


def assess_quality(
    docs: DataFrame,
    *,
    carry: Sequence[str] | None = None,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Compute metrics once per ``text``, fit the label model on all documents, and score each document.

    The result has the pass-through columns in ``carry`` (all by default), the ``METRIC_COLUMNS``, and

    - ``votes``, one per rule, and ``quality``, the posterior probability of being good,
    - ``base_failed``: fewer than 20 words, or over 30% of them in repeated n-grams,
    - ``kept``: not ``base_failed``, and a quality of at least ``min_probability``.

    Null and empty texts get 0 for every metric and fail the base checks. Long texts are processed in full, in
    O(n log n) time. Duplicate rows are counted and scored individually, empty input gives empty output, and a
    pass-through column with the same name as a result column is overwritten.
    """
    metrics_df = reliable_checkpoint(measure(docs, carry))
    return judge(metrics_df, fit_label_model(metrics_df, rules), min_probability)


def filter_by_quality(
    docs: DataFrame, *, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the input rows that pass ``assess_quality``, unchanged."""
    other_cols = [F.col(quoted(name)) for name in docs.columns if name != "text"]
    packed_df = docs.select("text", F.struct(*other_cols).alias("others"))
    filtered_df = assess_quality(
        packed_df, rules=rules, min_probability=min_probability
    ).filter("kept")
    return filtered_df.select("text", "others.*").select(*map(quoted, docs.columns))


def measure(docs: DataFrame, carry: Sequence[str] | None = None) -> DataFrame:
    """Return the pass-through columns and each text's ``METRIC_COLUMNS``. Words are split on ASCII whitespace.

    Each step aliases its intermediate arrays to avoid recomputing them.
    """
    columns = [
        quoted(name)
        for name in (docs.columns if carry is None else carry)
        if name.lower() not in METRIC_COLUMNS
    ]
    df = docs.select(
        F.struct(*columns).alias("row"), F.coalesce("text", F.lit("")).alias("text")
    )
    steps = [
        {
            "words": r"array_remove(split(text, r'\s'), '')",
            "lines": r"filter(split(text, '\n'), line -> line RLIKE r'\S')",
            "odd_words": f"array_remove(regexp_extract_all(text, r'{_NEXT_IRREGULAR_WORD_PATTERN}'), '')",
        },
        {
            "n_words": "size(words)",
            "distinct_words": "array_distinct(words)",
            "odd": "concat_ws(' ', odd_words)",
        },
        *_build_repetition_steps(),
        {
            "word_chars": "length(concat_ws('', words))",
            "n_symbols": "regexp_count(odd, '[#*$%&|<>]')",
            "n_lines": "size(lines)",
            "n_dup_lines": "size(lines) - size(array_distinct(lines))",
            "n_distinct_words": "size(distinct_words)",
            "n_function_words": f"size(array_intersect(distinct_words, array{tuple(FUNCTION_WORDS)}))",
            "n_plain_words": "n_words - size(odd_words)",
            "n_shouted_words": r"regexp_count(odd, r'\p{Lu}\p{Lu}\S*+')",
            "n_mark_runs": r"regexp_count(odd, r'[!?#*$%&]{2,}+')",
            "n_stutters": "size(array_remove(zip_with(words, slice(words, 2, n_words), (a, b) -> a <=> b), false))",
        },
    ]
    for step in steps:
        df = df.selectExpr(
            "*", *(f"{expression} AS {name}" for name, expression in step.items())
        )
    return df.select("row.*", *(F.col(name).cast("long") for name in METRIC_COLUMNS))


def _build_repetition_steps() -> list[dict[str, str]]:
    """Build the SQL projections that count the words covered by repeated n-grams.

    N-gram hashes are built by doubling the window three times. If all hashes are distinct, so are the n-grams.
    Otherwise hash and position are packed into one sort key, and only n-grams that share a hash are re-sorted by text.
    """
    ngram = ", ".join(f"words[place + {offset}]" for offset in range(REPEAT_WINDOW))

    def hash_pairs(column: str, offset: int) -> str:
        return f"zip_with({column}, slice({column}, {offset + 1}, n_words), (a, b) -> xxhash64(a, b))"

    def find_duplicates(column: str, condition: str, positions: str) -> str:
        pairs = f"zip_with({column}, slice({column}, 2, n_words), (a, b) -> if({condition}, {positions}, array()))"
        return f"array_distinct(flatten({pairs}))"

    sort_keys = "transform(hashes, (digest, place) -> shiftleft(digest, 32) + place)"
    candidates = find_duplicates(
        "by_hash",
        "shiftright(a ^ b, 32) = 0",
        f"array(int(a & {2**31 - 1}), int(b & {2**31 - 1}))",
    )
    return [
        {"twos": hash_pairs("words", 1)},
        {"fours": hash_pairs("twos", 2)},
        {
            "hashes": f"slice({hash_pairs('fours', 4)}, 1, greatest(n_words - {REPEAT_WINDOW - 1}, 0))"
        },
        {
            "by_hash": f"if(size(array_distinct(hashes)) < size(hashes), sort_array({sort_keys}), NULL)"
        },
        {
            "by_text": f"sort_array(transform({candidates}, place -> struct(concat_ws(' ', {ngram}) AS text, place)))"
        },
        {
            "repeats": f"sort_array({find_duplicates('by_text', 'a.text = b.text', 'array(a.place, b.place)')})"
        },
        {"n_repeat_words": f"""coalesce(aggregate(
                zip_with(repeats, slice(repeats, 2, n_words), (place, next) -> least({REPEAT_WINDOW}, next - place)),
                0, (n, covered) -> n + covered), 0)"""},
    ]


def fit_label_model(metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit the label model to the counts of each vote combination, ignoring texts with no words."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules")
    counts_df = (
        metrics_df.filter("n_words > 0")
        .select(_vote_array(rules).alias("votes"))
        .groupBy("votes")
        .count()
    )
    return expectation_maximisation(
        {tuple(votes): n for votes, n in sorted(counts_df.collect())}, rules
    )


def expectation_maximisation(
    counts: Mapping[tuple[int, ...], int],
    rules: Sequence[Rule],
    *,
    prior_share: float = 0.02,
    max_steps: int = 200,
) -> LabelModel:
    """Estimate the maximum a posteriori model from the counts of vote combinations.

    Each class is smoothed with pseudo-counts that follow the prior: 20, plus ``prior_share`` of the corpus size. This
    stops the "bad" class from converging on a harmless minority in a clean corpus, regardless of its size.
    """
    model = prior = LabelModel.presumed(rules)
    n_docs = sum(counts.values())
    pseudo_count = 20 + prior_share * n_docs

    def estimate_probs(
        weights: dict[tuple[int, ...], float], priors: tuple[dict, ...]
    ) -> tuple[dict, ...]:
        rule_totals = [
            {vote: pseudo_count * prob for vote, prob in rule_prior.items()}
            for rule_prior in priors
        ]
        for votes, weight in weights.items():
            for totals, vote in zip(rule_totals, votes, strict=True):
                totals[vote] += weight
        return tuple(
            {vote: n / sum(totals.values()) for vote, n in totals.items()}
            for totals in rule_totals
        )

    for _ in range(max_steps):
        good = {votes: n * model.posterior(votes) for votes, n in counts.items()}
        bad = {votes: n - good[votes] for votes, n in counts.items()}
        p_good = (sum(good.values()) + pseudo_count * prior.good_share) / (
            n_docs + pseudo_count
        )
        converged = abs(p_good - model.good_share) < 1e-10
        model = LabelModel(
            model.rules,
            p_good,
            estimate_probs(good, prior.if_good),
            estimate_probs(bad, prior.if_bad),
        )
        if converged:
            break
    return model


def judge(
    metrics_df: DataFrame, model: LabelModel, min_probability: float = 0.5
) -> DataFrame:
    """Add the ``assess_quality`` result columns using ``model``, which may have been fitted on another corpus."""
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return (
        metrics_df.withColumns(
            {"base_failed": base_failed, "votes": _vote_array(model.rules)}
        )
        .withColumn("quality", model.posterior_column(F.col("votes")))
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
        )
    )


def _vote_array(rules: Sequence[Rule]) -> Column:
    return F.array(*(rule.vote() for rule in rules))
