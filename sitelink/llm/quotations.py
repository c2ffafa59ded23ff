"""Reconstruct conversation threads from messages that quote each other.

Quoted lines start with one '>' per level. Each passage is normalised for case and whitespace, then hashed in full, by
paragraph and by sentence, so rewrapped or truncated quotations still match. A reply's parent is a source of its
shallowest quotations. Since many messages may contain the same text, each original is also keyed by the chain of text
it quotes, which its replies repeat one level deeper. Each key is owned by its earliest message. Linking and ordering
use only hashes and keys. Quoted text is never shuffled, and a message body is shuffled only to join it to its turn.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
)

from sitelink.llm.batches import apply_arrow_udf
from sitelink.llm.prefilter import split_by_presence
from sitelink.operators.joins import lookup
from sitelink.operators.numbering import add_row_numbers
from sitelink.operators.rows import union_all
from sitelink.operators.scratch import materialize, tidily

_QUOTE_PREFIX = re.compile(r"(?:[ \t]*>)*")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|schrieb[^:]{0,100}|a écrit|escribió)\s?:\s*$"
)
_PARAGRAPH_BREAK = re.compile(r"\n\s*\n")
_SENTENCE_BREAK = re.compile(r"(?<=[.!?])\s+")

_PARSED_SCHEMA = (
    "body string, passages array<struct<hash: binary, level: int, n_chars: int>>,"
    " own_chains array<binary>, quoted_chain binary"
)
_PASSAGE_TYPE = pa.struct(
    [("hash", pa.binary()), ("level", pa.int32()), ("n_chars", pa.int32())]
)
_CHAIN_FIELDS = [("own_chains", pa.list_(pa.binary())), ("quoted_chain", pa.binary())]


@tidily
def link_quotations(
    messages: DataFrame, scope: Column | None = None, min_words: int = 4
) -> DataFrame:
    """Group messages (`message_id`, `sent_at`, `role`, `text`) into threads by matching quoted text.

    Returns one row per message: `conversation_id` (the root message id), `turn` (0-based, ordered by reply `depth`,
    time and id), `message_id`, `parent_id`, `depth`, `role`, and `text` with quoted and "... wrote:" lines removed.

    The parent is an earlier message in the same `scope` (e.g. a mailing list): the earliest whose body and quotations
    exactly match every quoted level. Otherwise, candidates are ranked by shallowest matched quotation, then longest
    chain of deeper levels that the candidate also quotes, then most quoted characters, then most recent message.
    Shared text is attributed to its earliest source only if no deeper level disambiguates it. Partial passages
    need at least `min_words` words to match. A message with no matched quotation starts a new conversation.

    Null text is treated as empty, and null timestamps sort first. Rows are deduplicated by id, keeping the minimum by
    time, role and body. Rows with a null id can't be referenced and are dropped. Other columns are ignored.
    """
    scope = array(lit("") if scope is None else scope).alias("scope")
    parsed_col = apply_arrow_udf(
        partial(_parse_messages, min_words=min_words), _PARSED_SCHEMA, "text"
    ).alias("parsed")
    rows = messages.filter("message_id is not null").select(
        "message_id", "sent_at", "role", parsed_col, scope
    )
    parsed = _deduplicate_messages(materialize(rows))
    lineage = union_all(_resolve_root_ancestors(_resolve_parents(parsed)))

    threaded = parsed.join(lineage, "message_id", "left").select(
        coalesce("ancestor", "message_id").alias("conversation_id"),
        coalesce("depth", lit(0)).alias("depth"),
        "message_id",
        "parent_id",
        "sent_at",
    )
    numbered = add_row_numbers(
        threaded, ["conversation_id", "depth", "sent_at", "message_id"], "number"
    )
    roots = numbered.filter("depth = 0").select(
        "conversation_id", col("number").alias("opening")
    )
    turn = (col("number") - col("opening")).alias("turn")
    bodies = parsed.select("message_id", "role", col("parsed.body").alias("text"))
    return (
        numbered.join(roots, "conversation_id")
        .join(bodies, "message_id")
        .select(
            "conversation_id", turn, "message_id", "parent_id", "depth", "role", "text"
        )
    )


def split_by_quote_level(text: str) -> list[tuple[int, str]]:
    """Split a message into ordered (level, passage) pairs, dropping attribution lines. Level 0 is unquoted text."""
    prefixed = [(_QUOTE_PREFIX.match(line)[0], line) for line in text.split("\n")]
    lines = [(prefix.count(">"), line[len(prefix) :]) for prefix, line in prefixed]
    non_blank = [i for i, (level, line) in enumerate(lines) if level or line.strip()]
    candidates = (i for i, j in pairwise(non_blank) if lines[j][0] > lines[i][0])
    attributions = {i for i in candidates if _ATTRIBUTION.search(lines[i][1])}
    runs = groupby(
        (line for i, line in enumerate(lines) if i not in attributions), itemgetter(0)
    )
    passages = (
        (level, "\n".join(line for _, line in run).strip()) for level, run in runs
    )
    return [(level, passage) for level, passage in passages if passage]


def _parse_messages(texts: pa.Array, min_words: int) -> pa.Array:
    rows = []
    for text in texts.to_pylist():
        passages = split_by_quote_level(text or "")
        min_levels: dict[str, int] = {}
        for level, passage in sorted(passages, reverse=True):
            min_levels.update(
                dict.fromkeys(_iter_text_units(passage, min_words), level)
            )
        hashed = [
            (xxhash.xxh128_digest(unit.encode()), level, len(unit))
            for unit, level in min_levels.items()
        ]
        body = "\n\n".join(passage for level, passage in passages if not level)
        rows.append((body, hashed, *_hash_quote_chains(passages)))
    return pa.array(
        rows,
        pa.struct(
            [
                ("body", pa.string()),
                ("passages", pa.list_(_PASSAGE_TYPE)),
                *_CHAIN_FIELDS,
            ]
        ),
    )


def _hash_quote_chains(
    passages: list[tuple[int, str]],
) -> tuple[list[bytes], bytes | None]:
    """Return chain hashes of the body plus its first 0, 1, 2, ... quoted levels, and one of all quoted levels alone."""

    def chain_hashes(hashes: list[bytes]) -> list[bytes]:
        return list(
            accumulate(hashes, lambda acc, digest: xxhash.xxh128_digest(acc + digest))
        )

    body_hashes, quote_hashes = [], []
    for level, run in groupby(sorted(passages, key=itemgetter(0)), itemgetter(0)):
        words = " ".join(passage for _, passage in run).casefold().split()
        (quote_hashes if level else body_hashes).append(
            xxhash.xxh128_digest(" ".join(words).encode())
        )
    return chain_hashes(body_hashes + quote_hashes) if body_hashes else [], (
        chain_hashes(quote_hashes)[-1] if quote_hashes else None
    )


def _iter_text_units(passage: str, min_words: int) -> Iterator[str]:
    """Yield the normalised passage, then its paragraphs and sentences that have at least `min_words` words."""
    passage = passage.casefold()
    yield " ".join(passage.split())
    for paragraph in _PARAGRAPH_BREAK.split(passage):
        for part in paragraph, *_SENTENCE_BREAK.split(paragraph):
            if len(words := part.split()) >= min_words:
                yield " ".join(words)


def _deduplicate_messages(parsed: DataFrame) -> DataFrame:
    """Keep the minimum row per `message_id`. Ids are counted first so that most unique rows skip the shuffle."""
    duplicate_ids = materialize(
        parsed.groupBy("message_id").count().filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return parsed
    candidates, unique_rows = split_by_presence(parsed, duplicate_ids, ["message_id"])
    deduplicated = candidates.groupBy("message_id").agg(
        F.min(struct(*parsed.columns)).alias("row")
    )
    return materialize(unique_rows.unionByName(deduplicated.select("row.*")))


def _resolve_parents(parsed: DataFrame) -> DataFrame:
    """Resolve each reply's `parent_id`, falling back to passage lookups only if its quote chain has no exact match."""
    messages = parsed.select(
        "message_id",
        "scope",
        struct("sent_at", "message_id").alias("message"),
        "parsed.*",
    )
    owners = _find_first_authors(
        messages.withColumn("chain", explode("own_chains")), ["scope", "chain"]
    )
    replies = messages.selectExpr("scope", "message", "quoted_chain as chain").filter(
        "chain is not null"
    )
    parent_id = expr("if(owner < message, owner.message_id, null)").alias("parent_id")
    exact_matches = materialize(
        lookup(replies, owners, ["scope", "chain"]).select(
            "message.message_id", parent_id
        )
    )
    unmatched = exact_matches.filter("parent_id is null").select("message_id")
    if unmatched.isEmpty():
        return exact_matches
    passages = messages.select("message_id", "scope", "message", inline("passages"))
    return exact_matches.filter("parent_id is not null").union(
        materialize(_resolve_parents_by_passages(passages, unmatched))
    )


def _find_first_authors(originals: DataFrame, keys: list[str]) -> DataFrame:
    """Return the earliest message per key and flag shared keys. One owner per key avoids join fan-out on hot keys."""
    is_shared = (count("*") > 1).alias("is_shared")
    return materialize(
        originals.groupBy(*keys).agg(F.min("message").alias("owner"), is_shared)
    )


def _resolve_parents_by_passages(passages: DataFrame, replies: DataFrame) -> DataFrame:
    """Resolve parents for replies whose quotations are truncated, mixed or only partially matched."""
    owners = _find_first_authors(passages.filter("level = 0"), ["scope", "hash"])
    shared = materialize(
        lookup(
            passages.filter("level = 0"),
            owners.filter("is_shared"),
            ["scope", "hash"],
            "left_semi",
        )
    )
    relevant_ids = materialize(replies.union(shared.select("message_id")).distinct())
    quotations = split_by_presence(
        passages.filter("level > 0"), relevant_ids, ["message_id"]
    )[0]
    quotations = materialize(
        lookup(
            quotations.join(relevant_ids, "message_id", "left_semi"),
            owners,
            ["scope", "hash"],
        )
    )
    lineage = materialize(_build_quote_lineage(quotations))

    start = array_position(
        transform("trail", lambda entry: entry.source.writer.isNotNull()), True
    ).cast("int")
    matched_replies = (
        lineage.join(replies, "message_id", "left_semi")
        .filter(start > 0)
        .select(
            "message_id",
            element_at("trail", start).level.alias("level"),
            element_at("trail", start).source.writer.alias("first_writer"),
            F.slice("trail", start + 1, size("trail")).alias("trail"),
        )
    )
    keys = ["scope", "hash", "chain"]
    source_chains = _with_chain_hashes(shared.join(lineage, "message_id"))
    reply_chains = _with_chain_hashes(
        quotations.filter("is_shared")
        .drop("owner", "is_shared")
        .join(matched_replies, ["message_id", "level"])
    )
    matches = lookup(
        reply_chains, _find_first_authors(source_chains, keys), keys, "inner"
    ).filter("owner < message")
    overlap = matches.groupBy("message_id", "owner", "reach").agg(
        F.sum("n_chars").alias("n_chars")
    )
    best_matches = overlap.groupBy("message_id").agg(
        F.max(struct("reach", "n_chars", "owner")).owner.alias("owner")
    )
    parent_id = coalesce("owner.message_id", "first_writer").alias("parent_id")
    return matched_replies.join(best_matches, "message_id", "left").select(
        "message_id", parent_id
    )


def _build_quote_lineage(quotations: DataFrame) -> DataFrame:
    """Build each message's `trail`: an ordered array of its quoted levels, each with a `source`.

    The source is the earlier message (`writer`) owning most of the level, even if truncated, or else the `hash`
    of the level's longest passage.
    """
    earlier_owner = expr("if(owner < message, owner, null)").alias("owner")
    overlap = quotations.groupBy("message_id", "level", earlier_owner).agg(
        F.sum("n_chars").alias("n_chars"),
        F.max(struct("n_chars", "hash")).hash.alias("hash"),
    )
    source = expr(
        "struct(owner.message_id as writer, if(owner is null, hash, null) as hash)"
    ).alias("source")
    best_match = F.max(struct(isnotnull("owner"), "n_chars", "owner", source))
    sources = overlap.groupBy("message_id", "level").agg(
        best_match.source.alias("source")
    )
    return sources.groupBy("message_id").agg(
        sort_array(collect_list(struct("level", "source"))).alias("trail")
    )


def _with_chain_hashes(df: DataFrame) -> DataFrame:
    """Explode `trail` into one row per prefix, with a hash of its sources (`chain`) and its last index (`reach`)."""
    chains = transform(
        "trail", lambda _, i: unhex(md5(to_json(F.slice("trail.source", 1, i + 1))))
    )
    return df.select("*", posexplode(chains).alias("reach", "chain")).drop("trail")


def _resolve_root_ancestors(parents: DataFrame) -> Iterator[DataFrame]:
    """Find each reply's root `ancestor` and `depth` by pointer doubling. Parents precede replies, ruling out cycles."""
    pending = parents.selectExpr(
        "message_id",
        "parent_id",
        "parent_id as ancestor",
        "1L as depth",
        "false as arrived",
    )
    resolved = []
    while True:
        pointers = union_all([pending, *resolved]).selectExpr(
            "message_id as ancestor",
            "ancestor as further",
            "depth as more",
            "arrived as arrives",
        )
        updated = pending.join(pointers, "ancestor", "left").selectExpr(
            "message_id",
            "parent_id",
            "coalesce(further, ancestor) as ancestor",
            "depth + coalesce(more, 0) as depth",
            "coalesce(arrives, true) as arrived",
        )
        updated = materialize(updated)
        resolved.append(updated.filter("arrived"))
        yield resolved[-1]
        pending = updated.filter("not arrived")
        if pending.isEmpty():
            return
