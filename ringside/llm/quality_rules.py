"""Rule-based quality filtering, following Rae et al. (2021).

The rule thresholds are compiled into a single SQL expression, which Spark evaluates in the task
that scans the text. No UDF or shuffle is required.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringside.functions.sql import let, literal, literals, matches, names_where, quote
from ringside.llm.rows import with_struct_fields
from ringside.llm.texts import SPACE, WORD

# The most common function words in English, French, German and Spanish.
STOP_WORDS = (
    *"the be to of and that have with a in is it for on as was".split(),
    *"le la les de des du et un une est que qui dans pour".split(),
    *"der die das und den dem ein eine ist zu von mit nicht für".split(),
    *"el los las del y en una por con para es se no al".split(),
)

_SYMBOL = r"[#*$%&|<>]"
_BULLET_LINE = rf"\A{SPACE}*+[-*•‣◦]"
_ELLIPSIS_LINE = rf"(\.\.\.|…){SPACE}*+\z"


class Rule(NamedTuple):
    """Inclusive bounds on a count, or on its ratio to the count named by ``per``."""

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None


BASE_RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", high=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", low=2, high=12),
    Rule("symbols", "n_symbols", per="n_words", high=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", low=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add the counts below, the ``failed_rules`` names, and ``kept`` (true if no rule failed).

    - ``n_words``, ``word_chars`` (code points in words) and ``n_stop_words`` (case-insensitive);
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text;
    - ``n_lines``: non-blank lines, including ``n_dup_lines`` (duplicates of an earlier line),
      ``n_bullet_lines`` and ``n_ellipsis_lines``.

    All counts are 0 for null or blank texts. Ratios with a zero denominator and values exactly on a
    bound pass. Rows are evaluated independently, so duplicate rows get the same result.
    """
    count_exprs = _count_exprs(stop_words)
    unknown_counts = {name for rule in rules for name in (rule.count, rule.per)} - {
        *count_exprs,
        None,
    }
    if unknown_counts:
        raise ValueError(
            f"There are no such counts: {', '.join(sorted(unknown_counts))}"
        )
    failed_rules_expr = names_where(
        (rule.name, _violation_condition(rule)) for rule in rules
    )
    count_fields = ", ".join(f"counts.{name} AS {name}" for name in count_exprs)
    bindings = {
        "text": f"coalesce({quote(text_col)}, '')",
        "words": f"regexp_extract_all(text, {literal(WORD)}, 0)",
        "lines": rf"filter(split(text, '\n'), line -> {matches('line', WORD)})",
        "counts": f"struct({', '.join(f'bigint({sql}) AS {n}' for n, sql in count_exprs.items())})",
        "failed": failed_rules_expr,
    }
    result_expr = (
        f"struct({count_fields}, failed AS failed_rules, size(failed) = 0 AS kept)"
    )
    for name, value in reversed(bindings.items()):
        result_expr = let(name, value, result_expr)
    return with_struct_fields(docs, expr(result_expr))


def _violation_condition(rule: Rule) -> str:
    """Build a SQL predicate that is true when the rule is violated.

    Bounds are multiplied by the denominator in decimal arithmetic, so boundary cases are exact.
    """
    denominator = f"counts.{rule.per}" if rule.per else "1"
    bounds = [
        (op, bound)
        for op, bound in (("<", rule.low), (">", rule.high))
        if bound is not None
    ]
    conditions = (
        f"counts.{rule.count} {op} {float(bound)!r}BD * {denominator}"
        for op, bound in bounds
    )
    return " OR ".join(conditions) or "false"


def _count_exprs(stop_words: Collection[str]) -> dict[str, str]:
    def count_matching_lines(pattern: str) -> str:
        return f"size(filter(lines, line -> {matches('line', pattern)}))"

    stop_words_sql = literals(sorted({word.lower() for word in stop_words})) or "NULL"
    return {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_stop_words": f"size(filter(words, word -> lower(word) IN ({stop_words_sql})))",
        "n_symbols": f"regexp_count(text, {literal(_SYMBOL)})",
        "n_repeat_words": f"IF(size(words) < 4, 0, {_count_repeated_words()})",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": count_matching_lines(_BULLET_LINE),
        "n_ellipsis_lines": count_matching_lines(_ELLIPSIS_LINE),
    }


def _count_repeated_words() -> str:
    """Build SQL that counts the words covered by repeated trigrams, using an O(n log n) sort.

    Integers sort much faster than strings, so each trigram's hash and start index are first packed
    into a bigint. Only trigrams that share a hash are then compared as strings.
    """
    trigram = "words[i], words[i + 1], words[i + 2]"
    packed = f"""transform(sequence(0, size(words) - 3),
        i -> shiftleft(bigint(hash({trigram})), 32) | i)"""
    candidates = f"transform({_find_duplicates(packed, 'shiftright({}, 32)')}, x -> int(x & 2147483647))"
    phrases = f"transform({candidates}, i -> struct(concat_ws(' ', {trigram}) AS phrase, i AS start))"
    covered_counts = (
        "transform(starts, (start, k) -> least(3, get(starts, k + 1) - start))"
    )
    total = f"aggregate({covered_counts}, 0, (so_far, n) -> so_far + n)"
    return let(
        "starts", f"sort_array({_find_duplicates(phrases, '{}.phrase')}.start)", total
    )


def _find_duplicates(array_expr: str, key: str) -> str:
    """Build SQL that returns all array elements whose key occurs more than once.

    ``key`` is a format template that extracts an element's leading sort key.
    """
    current_key, prev_key, next_key = map(
        key.format, ("item", "get(sorted, k - 1)", "get(sorted, k + 1)")
    )
    duplicates = f"filter(sorted, (item, k) -> {current_key} = {prev_key} OR {current_key} = {next_key})"
    return let("sorted", f"sort_array({array_expr})", duplicates)
