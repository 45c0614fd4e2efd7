"""Boilerplate line removal by template mining with a fixed-depth parse tree (Drain; He et al., ICWS 2017).

Tokens that contain a digit are masked as variables first. Each line is then routed to a leaf by its token count and
leading tokens. Within a leaf, a token is *frequent* if enough lines have it at the same position, regardless of the
leaf's size. A line's *signatures* are leave-one-out subsets of its most frequent tokens, each with as many tokens as a
template must fix. Another signature uses the same number of its rarest tokens, since names shared by many templates can
be more frequent than a template's own words. Lines that share a signature belong to one template and are dropped if
they occur in enough documents. The leaf's remaining lines are then re-ranked until no more are dropped. Duplicate texts
count once; otherwise a document would be emptied just because it was duplicated.

Unlike a log parser that compares lines sequentially, this uses the tree as a grouping key and summarises each leaf
with counts. Templates are therefore independent of line order, and no leaf has to be processed by a single task.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changemill.llm.frames import unpack_row, pack_row
from changemill.llm.text import WORD_PATTERN, document_key, null_to_empty, split_words
from changemill.operators.joins import lookup_join, union_by_name
from changemill.sources.scratch import materialize

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*+"
_TOKEN_WITHOUT_DIGIT = r"(?<!\S)[^\s\d]++(?!\S)"

# Each entry is two longs (key and count), so this limits the broadcast hash table to tens of megabytes.
_MAX_BROADCAST_KEYS = 1_000_000

_FORM_KEY = ("leaf", "form_hash")


@dataclass(frozen=True)
class TemplateTree:
    """Settings for parsing lines and classifying templates as boilerplate.

    A template fixes ``min_similarity`` of a line's tokens, including at least one after the ``leading_tokens``. It is
    recurring if it appears in ``min_documents`` distinct texts. A token is frequent if it appears in that many lines.
    """

    leading_tokens: int = 2
    min_similarity: float = 0.6
    min_documents: int = 10


def find_boilerplate_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return boilerplate lines: ``document`` (id and text hash), 0-based ``line_no``, ``template``, ``n_documents``.

    A line that matches several recurring templates is returned once, with the one found in the most documents.
    """
    lines, forms, recurring = _parse_documents(docs, tree)
    by_form = _with_document_frequency(recurring, lines).groupBy(*_FORM_KEY)
    top_signatures = by_form.agg(
        F.max(F.struct("n_documents", "signature")).alias("widest")
    ).select(*_FORM_KEY, "widest.*")
    members = lookup_join(
        recurring,
        top_signatures.select("signature").distinct(),
        ["signature"],
        "left_semi",
    )
    form_templates = lookup_join(
        top_signatures,
        _build_templates(members.join(forms, list(_FORM_KEY))),
        ["signature"],
        "inner",
    )
    return lookup_join(lines, form_templates, _FORM_KEY, "inner").select(
        "document", "line_no", "template", "n_documents"
    )


def drop_boilerplate_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Remove boilerplate from ``text`` and add ``n_lines`` and ``n_dropped``, replacing columns with those names.

    Text is split on line feeds. Blank lines are always kept, and lines with only numbers must match exactly. Null text
    stays null and has zero lines. Identical texts count as one document, and rows with null or duplicate ids are
    distinguished by their text. Near duplicates count separately, so remove them first.
    """
    parsed_lines, _, recurring = _parse_documents(docs, tree)
    boilerplate = lookup_join(
        parsed_lines, recurring.select(*_FORM_KEY).distinct(), _FORM_KEY, "left_semi"
    )
    dropped_by_doc = boilerplate.groupBy("document").agg(
        F.collect_set("line_no").alias("dropped")
    )
    rows = lookup_join(
        docs.select(pack_row(), document_key().alias("document")),
        dropped_by_doc,
        ["document"],
    )
    lines = F.col("lines")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
    )
    result_cols = {
        "text": F.coalesce(
            F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n"),
            "row.text",
        ),
        "n_lines": F.zeroifnull(F.array_size(lines)).cast("long"),
        "n_dropped": F.zeroifnull(F.array_size("dropped")).cast("long"),
    }
    return unpack_row(rows.withColumn("lines", F.split("row.text", "\n")), result_cols)


def _parse_documents(
    docs: DataFrame, tree: TemplateTree
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the candidate lines, their distinct forms, and each form's recurring signatures."""
    lines = _parse_lines(docs, tree.leading_tokens)
    # Prune leaves with too few lines for a recurring template, which filters out nearly all prose.
    candidate_leaves = (
        lines.groupBy("leaf")
        .count()
        .filter(F.col("count") >= tree.min_documents)
        .select("leaf")
    )
    lines = lines.join(
        _materialize_join_keys(candidate_leaves, "leaves"), "leaf"
    ).withColumn("form_hash", F.xxhash64("form"))
    lines = materialize(lines, "lines")
    forms = materialize(
        lines.groupBy(*_FORM_KEY, "form").agg(F.count("*").alias("n_lines")), "forms"
    )

    recurring_per_pass, remaining_forms = [], forms
    while not recurring_per_pass or not remaining_forms.isEmpty():
        signatures = materialize(
            _compute_signatures(remaining_forms, tree), "signatures"
        )
        recurring = _with_document_frequency(signatures, lines).filter(
            F.col("n_documents") >= tree.min_documents
        )
        recurring = materialize(recurring.drop("n_documents"), "recurring")
        recurring_per_pass.append(recurring)
        # Forms without a signature have too few frequent tokens for any template, so they are not retried.
        unmatched_keys = signatures.select(*_FORM_KEY).subtract(
            recurring.select(*_FORM_KEY)
        )
        unmatched_keys = lookup_join(
            unmatched_keys, recurring.select("leaf").distinct(), ["leaf"], "left_semi"
        )
        remaining_forms = materialize(
            lookup_join(remaining_forms, unmatched_keys, _FORM_KEY, "left_semi"),
            "forms",
        )
    return lines, forms, union_by_name(recurring_per_pass)


def _with_document_frequency(signatures: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``n_documents``, the number of distinct texts that contain each signature."""
    line_signatures = lookup_join(lines, signatures, _FORM_KEY, "inner")
    doc_frequencies = line_signatures.groupBy("signature").agg(
        F.count_distinct("document.text_hash").alias("n_documents")
    )
    return lookup_join(signatures, doc_frequencies, ["signature"], "inner")


def _materialize_join_keys(keys: DataFrame, purpose: str) -> DataFrame:
    """Materialize the join keys and add a broadcast hint if there are few enough."""
    keys = materialize(keys, purpose)
    return F.broadcast(keys) if keys.count() <= _MAX_BROADCAST_KEYS else keys


def _parse_lines(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Return the ``form`` (space-joined masked tokens) and ``leaf`` (tree path hash) of each line that has a word."""
    texts = docs.select(
        document_key().alias("document"), null_to_empty("text").alias("text")
    )
    lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    line = F.col("line")
    has_mixed_tokens = line.rlike(r"\d") & line.rlike(_TOKEN_WITHOUT_DIGIT)
    masked = F.when(
        has_mixed_tokens, F.regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
    ).otherwise(line)
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, leading_tokens))
    tokenized = lines.filter(line.rlike(WORD_PATTERN)).withColumn(
        "tokens", split_words(masked)
    )
    return tokenized.select(
        "document",
        "line_no",
        leaf.alias("leaf"),
        F.concat_ws(" ", "tokens").alias("form"),
    )


def _compute_signatures(forms: DataFrame, tree: TemplateTree) -> DataFrame:
    """Compute each form's signatures as XORs of token hashes, so that leaving out a token takes a single XOR."""
    tokenized = forms.withColumn("tokens", F.split("form", " ")).withColumn(
        "size", F.size("tokens")
    )
    token_rows = tokenized.select(
        *_FORM_KEY, "n_lines", "size", F.posexplode("tokens").alias("place", "token")
    )
    token_rows = token_rows.withColumn("token", F.xxhash64("leaf", "place", "token"))
    token_counts = token_rows.groupBy("token").agg(
        F.count("*").alias("n_forms"), F.sum("n_lines").alias("support")
    )
    frequent_tokens = _materialize_join_keys(
        token_counts.filter(F.col("support") >= tree.min_documents).drop("support"),
        "tokens",
    )

    # Rank tokens by distinct forms, so that a name in one heavily repeated line is not mistaken for a template token.
    sort_key = F.struct((-F.col("n_forms")).alias("rarity"), "place", "token")
    by_form = lookup_join(token_rows, frequent_tokens, ["token"], "inner").groupBy(
        *_FORM_KEY, "size"
    )
    ranked = by_form.agg(
        F.sort_array(F.collect_list(sort_key))["token"].alias("ranked")
    )
    n_fixed = _min_fixed_tokens(F.col("size"), tree)
    n_leading = tree.leading_tokens
    n_frequent = F.size("ranked")
    rarest_tokens = F.concat(
        F.slice("ranked", 1, n_leading),
        F.slice("ranked", n_leading - n_fixed, n_fixed - n_leading),
    )
    optional_tokens = F.slice(
        "ranked",
        n_leading + 1,
        F.when(n_frequent > n_fixed, n_fixed + 1 - n_leading).otherwise(0),
    )
    eligible_forms = ranked.filter(n_frequent >= n_fixed).withColumn(
        "commonest", _xor_hashes(F.slice("ranked", 1, n_fixed + 1))
    )
    # Express signatures as deltas from the XOR of the most frequent tokens, so that it is computed once per form.
    deltas = F.array_union(
        optional_tokens,
        F.array(_xor_hashes(rarest_tokens).bitwiseXOR(F.col("commonest"))),
    )
    variants = eligible_forms.select(
        *_FORM_KEY, "commonest", F.explode_outer(deltas).alias("difference")
    )
    signatures = variants.select(
        *_FORM_KEY,
        F.col("commonest").bitwiseXOR(F.col("difference")).alias("signature"),
    )

    short_forms = tokenized.filter(
        (F.col("n_lines") >= tree.min_documents) & (F.col("size") < n_fixed)
    )
    return signatures.unionByName(
        short_forms.select(*_FORM_KEY, F.col("form_hash").alias("signature"))
    )


def _xor_hashes(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x))


def _min_fixed_tokens(n_tokens: Column, tree: TemplateTree) -> Column:
    """Return how many tokens a template must fix. Uses a decimal, since float error could round the count up by one."""
    min_similarity = F.lit(Decimal(str(tree.min_similarity)))
    return F.greatest(
        F.ceil(n_tokens * min_similarity), F.lit(tree.leading_tokens + 1)
    ).cast("int")


def _build_templates(members: DataFrame) -> DataFrame:
    """Build each signature's ``template``, keeping the tokens shared by all its forms and using wildcards elsewhere."""
    token_rows = members.select(
        "signature", F.posexplode(F.split("form", " ")).alias("place", "token")
    )
    token_or_wildcard = F.when(
        F.min("token") == F.max("token"), F.min("token")
    ).otherwise(WILDCARD)
    template_tokens = token_rows.groupBy("signature", "place").agg(
        token_or_wildcard.alias("token")
    )
    ordered_tokens = F.sort_array(F.collect_list(F.struct("place", "token")))["token"]
    return template_tokens.groupBy("signature").agg(
        F.concat_ws(" ", ordered_tokens).alias("template")
    )
