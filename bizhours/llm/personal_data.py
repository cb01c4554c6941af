"""Detect and redact personal data (PII) and revealing terms, using only built-in Spark functions.

Masking an identifier is not enough if the surrounding words co-occur only with that identifier.
Under C-sanitisation (Sánchez and Batet, 2016), a term t reveals an entity c if

    PMI(c; t) = log(p(c | t) / p(c))  >=  -log(p(c)) / strictness

where p(c) is the fraction of all words in the corpus that occur near a mention of c, and p(c | t)
is that fraction among the occurrences of t.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizhours.llm.frames import filter_by_id, store, valid_utf8_text
from bizhours.operators.skew import salted_join

# Regex per identifier kind. Possessive quantifiers and anchoring to the start of a run keep
# matching linear and avoid stack overflows on very long runs of letters or digits.
IDENTIFIER_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = (*IDENTIFIER_PATTERNS, "name", "term")
REDACTED = "[REDACTED]"

_WORD_CHAR = r"[\p{L}\p{M}\p{N}]"
_ENTITY_TERM_KEYS = ["entity", "term"]


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for what to redact and how much disclosure to allow.

    `names` are phrases to redact besides the identifiers, matched as case-insensitive whole words.
    A `strictness` of 1 redacts only terms that fully disclose an entity; larger values redact more.
    A term co-occurs with a mention if it is within `context_chars` of it, and must do so in at
    least `min_texts` distinct texts to count as evidence. `taxonomy` maps a lower-case `term` to a
    `broader` one, which replaces it unless that also reveals an entity. A revealing term is
    replaced throughout the documents where it co-occurs with its entity, or in all documents if
    `everywhere` is set.
    """

    names: Sequence[str] = ()
    strictness: float = 1.05
    context_chars: int = 100
    min_texts: int = 1
    taxonomy: DataFrame | None = None
    everywhere: bool = False


def find_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Add a `spans` column with the `kind`, `start`, `end` and `replacement` of each redaction.

    Identifiers are the leftmost non-overlapping matches of each kind. IP addresses must have
    octets up to 255, cards 12 to 19 digits that pass the Luhn check, and phone numbers 9 to 15
    digits. Offsets are in code points and end-exclusive. Spans are sorted by start, then by
    `KINDS`, and spans of different kinds may overlap.

    Every row is returned and counts towards the estimates, including those with a null or
    duplicate id. Null and empty texts have no spans.
    """
    doc_spans = _find_spans(docs, policy)
    # Hold the join key in `spans` temporarily, as it is the only column that is safe to overwrite.
    keyed = docs.withColumn("spans", _row_key())
    output_spans = F.transform(
        doc_spans["spans"], lambda span: span.dropFields("reached")
    )
    spans = F.coalesce(output_spans, F.array()).alias("spans")
    joined = keyed.alias("docs").join(
        doc_spans, F.col("docs.spans") == doc_spans["key"], "left"
    )
    return joined.select(F.expr("docs.* EXCEPT (spans)"), spans)


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Replace each span detected by `find_personal_data` in `text`. Null texts stay null.

    Entities are replaced by their kind, such as `[EMAIL]`, and terms by their broader term or
    `REDACTED`.
    """
    last_end = "greatest(element_at(spans, -1).end, element_at(spans, -1).reached)"
    redacted_sql = f"""transform(array(encode(make_valid_utf8(text), 'UTF-32')), wide -> concat(
        array_join(transform(spans, s -> concat(
            {_substring_sql("s.reached", "s.start")}, IF(s.end > s.reached, s.replacement, ''))), ''),
        {_substring_sql(last_end, "length(wide) DIV 4")}))[0]"""
    text = F.expr(f"IF(spans IS NULL, text, {redacted_sql})")
    doc_spans = _find_spans(docs, policy)
    keyed = docs.select(_row_key(), F.struct("*").alias("row"))
    affected = (
        _filter_by_key_hash(keyed, doc_spans, "semi")
        .join(doc_spans, "key", "left")
        .select("*", "row.text")
    )
    redacted = affected.select(F.col("row").withField("text", text).alias("row"))
    return (
        _filter_by_key_hash(keyed, doc_spans, "anti")
        .select("row.*")
        .union(redacted.select("row.*"))
    )


def _substring_sql(start: str, end: str) -> str:
    """Build SQL that extracts the text between two offsets of the UTF-32 encoded `wide`."""
    # UTF-32 can be indexed in constant time. The added BOM preserves a leading BOM in the slice.
    slice_sql = f"substring(wide, int(4 * {start} + 1), int(4 * ({end} - {start})))"
    return f"decode(concat(X'0000FEFF', {slice_sql}), 'UTF-32')"


def _row_key() -> Column:
    """Build a composite key from `doc_id` and the text hash, since ids may not be unique."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("key")


def _filter_by_key_hash(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter by a hash of `key` to avoid shuffling the excluded texts."""
    df, keys = (table.withColumn("tag", F.xxhash64("key")) for table in (df, keys))
    return filter_by_id(df, keys, how, "tag").drop("tag")


def _find_spans(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return `spans` for each `key` that has any. `reached` is the maximum end of earlier spans."""
    texts = docs.select(_row_key(), valid_utf8_text())
    mentions = store(_find_mentions(texts, policy))
    columns = ("key", "kind", "start", "end", "replacement")
    entities = mentions.withColumn(
        "replacement", F.expr("concat('[', upper(kind), ']')")
    )
    terms = _find_term_spans(texts, mentions, policy)

    span_window = Window.partitionBy("key").orderBy("start", "rank")
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_sql = "struct(kind, start, end, replacement, reached) AS span"
    return store(
        entities.select(*columns)
        .union(terms.select(*columns))
        .withColumn("rank", F.array_position(F.lit(list(KINDS)), F.col("kind")))
        .withColumn("reached", F.coalesce(max_prev_end, F.lit(0)))
        .filter("kind != 'term' OR end > reached")
        .groupBy("key")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(start, rank, {span_sql}))).span AS spans"
            )
        )
    )


def _find_matches(texts: DataFrame, patterns: Mapping[str, Column]) -> DataFrame:
    """Return every match of each pattern with its offsets, deduplicated across identical rows.

    Spark does not report match positions, so offsets are running sums of the lengths of the
    matches and of the gaps between them.
    """
    values = (
        F.regexp_extract_all("text", p, 0).alias(kind) for kind, p in patterns.items()
    )
    gaps = (
        F.when(F.size(kind) > 0, F.split("text", pattern)).alias(f"{kind}_gaps")
        for kind, pattern in patterns.items()
    )
    extracted = texts.select("*", *values).select("key", *patterns, *gaps)
    match_structs_sql = ", ".join(
        f"""transform({kind}, (value, i) -> named_struct(
            'kind', '{kind}', 'number', i, 'value', value, 'gap', length({kind}_gaps[i])))"""
        for kind in patterns
    )
    matches = extracted.selectExpr("key", f"inline(concat({match_structs_sql}))")
    match_window = Window.partitionBy("key", "kind").orderBy("number")
    return (
        matches.repartition("key")
        .distinct()
        .withColumn("end", F.expr("sum(gap + length(value))").over(match_window))
        .selectExpr("*", "end - length(value) AS start")
    )


def _find_mentions(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the valid identifier and name matches, each with its normalised `entity` key."""
    patterns = {kind: F.lit(pattern) for kind, pattern in IDENTIFIER_PATTERNS.items()}
    if names := sorted(filter(None, policy.names), key=len, reverse=True):
        escaped = (
            "".join(f"\\x{{{ord(character):x}}}" for character in name)
            for name in names
        )
        patterns["name"] = _whole_word_pattern(F.lit("|".join(escaped)))

    luhn_sum = """aggregate(
        transform(split(reverse(digits), ''), (digit, i) -> int(digit) * (1 + i % 2)),
        0, (total, product) -> total + product % 10 + int(product / 10))"""
    is_valid = f"""CASE kind
        WHEN 'ip' THEN forall(split(value, '[.]'), part -> nvl(try_cast(part AS INT), 256) <= 255)
        WHEN 'card' THEN IF(length(digits) BETWEEN 12 AND 19, {luhn_sum} % 10 = 0, false)
        WHEN 'phone' THEN length(digits) BETWEEN 9 AND 15
        ELSE true END"""
    return (
        _find_matches(texts, patterns)
        .withColumn("digits", F.regexp_replace("value", "[^0-9]", ""))
        .filter(is_valid)
        .select(
            *("key", "kind", "start", "end"),
            F.expr(
                "concat(kind, IF(kind IN ('card', 'phone'), digits, lower(value))) AS entity"
            ),
        )
    )


def _extract_contexts(
    texts: DataFrame, mentions: DataFrame, context_chars: int
) -> DataFrame:
    """Extract the `words` on both sides of each `entity` mention, including in duplicate texts.

    A word near several mentions of the same entity is listed only for the first.
    """
    # Words touching the mention or the context boundary are fragments and are skipped. Padding
    # preserves whole words at the start and end of the text.
    width = context_chars + 1
    inner_word = F.lit(f"(?<=[^{_WORD_CHAR}]){_WORD_CHAR}++(?=[^{_WORD_CHAR}])")
    padded_sql = f"encode(concat(space({width}), text, space({width})), 'UTF-32')"

    prev_start = F.lag("origin").over(
        Window.partitionBy("key", "entity").orderBy("origin")
    )
    offsets = store(
        mentions.selectExpr(
            "key", "entity", f"explode(array(start, end + {width})) AS origin"
        )
        .withColumn(
            "overlap", F.greatest(prev_start + width - F.col("origin"), F.lit(0))
        )
        .groupBy("key")
        .agg(F.expr("collect_list(struct(entity, origin, overlap)) AS sides"))
    )
    context_sql = f"""inline(transform(array({padded_sql}), wide -> transform(sides, s -> named_struct(
        'entity', s.entity, 'overlap', int(s.overlap),
        'side', {_substring_sql("s.origin", f"s.origin + {width}")})))[0])"""
    contexts = (
        _filter_by_key_hash(texts, offsets, "semi")
        .join(offsets, "key")
        .selectExpr("key", context_sql)
    )
    n_overlap_words = F.regexp_count(F.left("side", "overlap"), inner_word)
    words = F.slice(
        F.regexp_extract_all("side", inner_word, 0), n_overlap_words + 1, width
    )
    return contexts.select("key", "entity", words.alias("words"))


def _find_term_spans(
    texts: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the spans of revealing terms with their replacements."""
    words = F.regexp_extract_all("text", F.lit(f"{_WORD_CHAR}+"), 0)
    term = F.lower("word")
    corpus_terms = texts.select("key", F.explode(words).alias("word")).withColumn(
        "term", term
    )
    contexts = store(_extract_contexts(texts, mentions, policy.context_chars))
    context_terms = contexts.withColumn("word", F.explode("words")).withColumn(
        "term", term
    )
    context_terms = context_terms.select("key", "entity", "word", "term")
    vocabulary = store(corpus_terms.groupBy("term").agg(F.expr("count(*) AS uses")))
    total_words = vocabulary.agg(F.sum("uses")).first()[0] or 1
    prior = F.expr(f"sum(size(words)) / {total_words} AS p")
    priors = store(contexts.groupBy("entity").agg(prior))

    revealing = _find_revealing_terms(context_terms, vocabulary, priors, policy)
    if policy.taxonomy is None:
        revealing = revealing.withColumn("replacement", F.lit(REDACTED))
    else:
        safe_terms = _find_safe_generalisations(
            context_terms, vocabulary, priors, policy
        )
        revealing = revealing.join(safe_terms, "term", "left").fillna(
            {"replacement": REDACTED}
        )
    revealing = store(revealing)

    if policy.everywhere:
        occurrences = salted_join(
            corpus_terms, revealing.drop("entity").distinct(), ["term"]
        )
    else:
        occurrences = salted_join(context_terms, revealing, _ENTITY_TERM_KEYS)
    redaction_rules = store(
        occurrences.groupBy("key").agg(
            _whole_word_pattern(F.array_join(F.collect_set("word"), "|")).alias(
                "pattern"
            ),
            F.expr(
                "map_from_entries(collect_set(struct(term, replacement))) AS replacements"
            ),
        )
    )
    affected = _filter_by_key_hash(texts, redaction_rules, "semi").join(
        redaction_rules, "key"
    )
    replacements = redaction_rules.selectExpr(
        "key", "explode(replacements) AS (term, replacement)"
    )
    return (
        _find_matches(affected, {"term": F.col("pattern")})
        .withColumn("term", F.lower("value"))
        .join(replacements, ["key", "term"], "left")
        .fillna({"replacement": REDACTED})
    )


def _find_revealing_terms(
    context_terms: DataFrame,
    vocabulary: DataFrame,
    priors: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return the (`entity`, `term`) pairs whose PMI meets the disclosure threshold."""
    cooccurrences = store(
        context_terms.groupBy(*_ENTITY_TERM_KEYS)
        .agg(
            F.expr("count(*) AS together"),
            F.expr("count(DISTINCT key.digest) AS texts"),
        )
        .filter(F.col("texts") >= policy.min_texts)
    )
    pair_stats = salted_join(
        salted_join(cooccurrences, vocabulary, ["term"]), priors, ["entity"]
    )
    pmi = F.expr("log2(least(together / uses, 1) / p)")
    return pair_stats.filter(pmi >= -F.log2("p") / policy.strictness).select(
        *_ENTITY_TERM_KEYS
    )


def _find_safe_generalisations(
    context_terms: DataFrame,
    vocabulary: DataFrame,
    priors: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Map each `term` to its broader term, provided the broader term reveals no entity.

    A broader term's counts include its own occurrences and those of the terms that map to it.
    """
    taxonomy = (
        policy.taxonomy.groupBy("term").agg(F.min("broader").alias("broader")).dropna()
    )
    term_to_broader = taxonomy.union(taxonomy.select("broader", "broader")).distinct()
    unsafe_terms = _find_revealing_terms(
        salted_join(context_terms, term_to_broader, ["term"]).withColumn(
            "term", F.col("broader")
        ),
        vocabulary.join(term_to_broader, "term")
        .groupBy(F.col("broader").alias("term"))
        .agg(F.sum("uses").alias("uses")),
        priors,
        policy,
    )
    safe_terms = taxonomy.join(
        unsafe_terms.selectExpr("term AS broader"), "broader", "anti"
    )
    return safe_terms.selectExpr("term", "broader AS replacement")


def _whole_word_pattern(alternatives: Column) -> Column:
    return F.concat(
        F.lit(f"(?iu)(?<!{_WORD_CHAR})(?:"), alternatives, F.lit(f")(?!{_WORD_CHAR})")
    )
