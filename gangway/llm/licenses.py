"""License detection by sentence matching and rules (German, Manabe and Inoue, 2010).

Each text is split into sentences, each normalized sentence is mapped to the identifiers of the
known license sentences it contains, and the identifier sequence is matched against ordered rules.
All steps are row-level Spark expressions, so no shuffle is needed. Texts and sentences without a
cue keyword cannot match any pattern and skip regex matching.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    col,
    concat,
    exists,
    flatten,
    format_string,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    replace,
    rlike,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from gangway.llm import license_catalog
from gangway.llm.license_catalog import GAP, TERMS, UNKNOWN_GRANT, Rule
from gangway.llm.workers import sanitize_text

# Split on a period followed by whitespace (except after an initial or abbreviation), or on a line
# with no words. A single newline is not a boundary because license headers are hard-wrapped.
_SENTENCE_END = r"\.(?<!\b(?:\p{L}|ver|inc|ltd)\.)\s|\n[^\p{L}\p{N}\n]*+\n"


@dataclass(frozen=True)
class LicenseCatalog:
    """Patterns and rules for a scan. Every matching sentence must contain one of the ``cues``."""

    sentences: Mapping[str, str] = field(
        default_factory=lambda: license_catalog.SENTENCE_PATTERNS
    )
    rules: Sequence[Rule] = license_catalog.RULES
    cues: Sequence[str] = license_catalog.CUE_KEYWORDS


def _normalize_sentence(sentence: Column) -> Column:
    for variant, replacement in (("licence", "license"), ("©", " copyright c ")):
        sentence = replace(sentence, lit(variant), lit(replacement))
    return regexp_replace(sentence, r"[^\p{L}\p{N}]+", " ")


def _match_identifiers(sentence: Column, catalog: LicenseCatalog) -> Column:
    """Return the identifiers of the patterns that match a normalized sentence, by position.

    Text with missing periods is not split, so it may match several patterns.
    """

    def find_matches(patterns: Mapping[str, str]) -> Column:
        candidates = (
            struct(
                regexp_instr(sentence, lit(rf"(?<!\S)(?:{pattern})(?!\S)")).alias(
                    "place"
                ),
                lit(identifier).alias("id"),
            )
            for identifier, pattern in patterns.items()
        )
        return F.filter(array(*candidates), lambda match: match.place > 0)

    def add_unknown_grant(matches: Column) -> Column:
        has_known_grant = exists(matches, lambda match: match.id.startswith("grant:"))
        return when(has_known_grant, matches).otherwise(
            concat(matches, find_matches(dict([UNKNOWN_GRANT])))
        )

    return sort_array(
        _evaluate_once(find_matches(catalog.sentences), add_unknown_grant)
    )["id"]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]


def sentence_identifiers(
    text: Column, catalog: LicenseCatalog = LicenseCatalog()
) -> Column:
    """Return the identifiers of all known license sentences in a text, in order of appearance."""

    def has_cue(lower_text: Column) -> Column:
        return reduce(or_, (lower_text.contains(cue) for cue in catalog.cues))

    def extract_identifiers(lower_text: Column) -> Column:
        sentences = transform(
            F.filter(split(lower_text, _SENTENCE_END), has_cue), _normalize_sentence
        )
        identifiers = flatten(
            transform(sentences, lambda sentence: _match_identifiers(sentence, catalog))
        )
        return when(has_cue(lower_text), identifiers).otherwise(array())

    return _evaluate_once(lower(text), extract_identifiers)


def _rule_pattern(rule: Rule) -> str:
    """Convert a rule to a regex over ``<identifier>`` tokens. A repeated sentence counts once.

    A gap cannot contain either of its adjacent identifiers, which keeps matching linear.
    """
    tokens = rule.sentences.split()
    literals = [rf"<\Q{token.removesuffix('?')}\E>" for token in tokens]

    def token_to_regex(index: int, token: str) -> str:
        if token == GAP:
            return rf"(?:(?!{literals[index - 1]}|{literals[index + 1]})<[^>]*+>)*+"
        return f"(?:{literals[index]}){'*+' if token.endswith('?') else '++'}"

    return "".join(token_to_regex(index, token) for index, token in enumerate(tokens))


def _match_rules(identifiers: Column, rules: Sequence[Rule]) -> Column:
    """Return the indices of matching rules. Each rule only sees identifiers not yet consumed."""
    patterns = lit([_rule_pattern(rule) for rule in rules])

    def make_state(remaining: Column, matched: Column) -> Column:
        return struct(remaining.alias("rest"), matched.alias("matched"))

    def apply_rule(acc: Column, rule_index: Column) -> Column:
        remaining = regexp_replace(acc.rest, patterns[rule_index], lit("|"))
        next_state = make_state(remaining, array_append(acc.matched, rule_index))
        is_match = acc.rest.contains("<") & rlike(acc.rest, patterns[rule_index])
        return when(is_match, next_state).otherwise(acc)

    deduplicated = F.filter(
        identifiers, lambda x, i: ~x.eqNullSafe(get(identifiers, i - 1))
    )
    sequence = array_join(
        transform(deduplicated, lambda x: format_string("<%s>", x)), ""
    )
    rule_indices = lit(list(range(len(rules))))
    return aggregate(
        rule_indices, make_state(sequence, array().cast("array<int>")), apply_rule
    ).matched


def with_licenses(
    df: DataFrame, catalog: LicenseCatalog = LicenseCatalog(), text_col: str = "text"
) -> DataFrame:
    """Scan the full text of each row and add license columns.

    - ``license_sentences``: identifiers of the known sentences, in order of appearance.
    - ``licenses``: distinct licenses matched by the rules, sorted most restrictive first and then
      by name. A grant of a license that is not in the catalog is reported as ``unknown``.
    - ``license`` and ``license_terms``: the first of those licenses and its reuse category.

    Null text, empty text and text with no license sentences yield two empty arrays and two nulls.
    A bare mention of a license or a negated grant does not count as a grant.
    """
    rule_licenses = array(
        *(
            struct(
                lit(-TERMS.index(rule.terms)).alias("order"),
                lit(rule.license).alias("license"),
                lit(rule.terms).alias("terms"),
            )
            for rule in catalog.rules
        )
    )
    matched_indices = _match_rules(col("license_sentences"), catalog.rules)
    licenses = sort_array(
        array_distinct(transform(matched_indices, lambda i: rule_licenses[i]))
    )
    most_restrictive = get("licenses", 0)
    return (
        df.withColumn(
            "license_sentences", sentence_identifiers(sanitize_text(text_col), catalog)
        )
        .withColumn("licenses", licenses)
        .withColumns(
            {
                "licenses": col("licenses.license"),
                "license": most_restrictive.license,
                "license_terms": most_restrictive.terms,
            }
        )
    )
