"""Split articles into chunks that fit an extractor's input size limit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hopweave.functions.columns import evaluate_once
from hopweave.functions.nested import explode_with_position

MAX_CHUNK_CHARS = 5_000
_SEPARATOR = r"\n\n"


def chunk_articles(articles: DataFrame, max_chars: int = MAX_CHUNK_CHARS) -> DataFrame:
    """Split each `body` into paragraphs and greedily pack them into chunks of up to `max_chars` characters.

    A paragraph that exceeds the limit becomes its own chunk. Every paragraph belongs to exactly one chunk.
    """
    paragraphs = evaluate_once(r"array_remove(split(body, '\n{2,}'), '')")
    article_paragraphs = articles.select("url", paragraphs.alias("texts")).where(
        "size(texts) > 0"
    )
    # The accumulator holds only chunk start indexes and the current chunk's length; text is concatenated once at the end.
    chunks_expr = f"""aggregate(
        transform(texts, (text, position) -> struct(position + 1 AS number, length(text) AS chars)),
        struct(cast(array() AS array<int>) AS firsts, {max_chars} AS filled),
        (so_far, next) -> if(so_far.filled + length('{_SEPARATOR}') + next.chars <= {max_chars},
            struct(so_far.firsts AS firsts, so_far.filled + length('{_SEPARATOR}') + next.chars AS filled),
            struct(array_append(so_far.firsts, next.number) AS firsts, next.chars AS filled)),
        scanned -> transform(scanned.firsts, (first, position) ->
            slice(texts, first, coalesce(get(scanned.firsts, position + 1), size(texts) + 1) - first)))"""
    chunks = explode_with_position(
        article_paragraphs.select("url", expr(chunks_expr).alias("chunks")),
        "chunks",
        "chunk",
        "chunk_no",
    )
    chunk_texts = chunks.selectExpr(
        "url",
        "chunk_no",
        "size(chunk) AS paragraphs",
        f"array_join(chunk, '{_SEPARATOR}') AS chunk_text",
    )
    return chunk_texts.selectExpr(
        "url", "chunk_no", "paragraphs", "length(chunk_text) AS chars", "chunk_text"
    )
