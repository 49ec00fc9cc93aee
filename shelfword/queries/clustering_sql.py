"""DuckDB reference queries for the ``clustering`` reports that do not require a k-means fit."""

from shelfword.queries.shared_sql import INDEX_CTES


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::UBIGINT * {factor}::UBIGINT % 4294967296)::UBIGINT"


def _rotate_left(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 2**bits)} | ({value} >> {32 - bits}))"


def _murmur3_mix_k1(block: str) -> str:
    return _multiply_uint32(
        _rotate_left(_multiply_uint32(block, 0xCC9E2D51), 15), 0x1B873593
    )


def _murmur3_mix_h1(state: str, block: str) -> str:
    mixed = _rotate_left(f"xor({state}, {_murmur3_mix_k1(block)})", 13)
    return _multiply_uint32(f"{mixed} * 5 + {0xE6546B64}", 1)


# Assign each word to a bucket using the 32-bit MurmurHash3 of its UTF-8 bytes, with seed 42.
_HASH_BUCKET_CTES = f"""
word_bytes AS (
    SELECT word, strlen(word) AS size, hex(encode(word)) || '00000000' AS digits
    FROM (SELECT DISTINCT word FROM product_words)
),
word_blocks AS (
    SELECT word, size, list_transform(range(0, 2 * size + 1, 8), lambda i: ('0x' ||
        digits[i + 7:i + 8] || digits[i + 5:i + 6] || digits[i + 3:i + 4] || digits[i + 1:i + 2]
    )::UBIGINT) AS blocks
    FROM word_bytes
),
word_hashes AS (
    SELECT word, size, blocks[-1] AS tail,
           list_reduce(blocks[:-2], lambda h, block: {_murmur3_mix_h1("h", "block")}, 42::UBIGINT) AS body
    FROM word_blocks
),
word_buckets AS (
    SELECT word, xor(xor(body, {_murmur3_mix_k1("tail")}), size::UBIGINT) AS h1,
           {_multiply_uint32("xor(h1, h1 >> 16)", 0x85EBCA6B)} AS h2,
           {_multiply_uint32("xor(h2, h2 >> 13)", 0xC2B2AE35)} AS h3,
           xor(h3, h3 >> 16)::BIGINT AS h4,
           (((h4 - (h4 >> 31) * 4294967296) % 500 + 500) % 500)::INT AS bucket
    FROM word_hashes
),
term_counts AS (
    SELECT category, raw_title, sku_id, bucket, count(*) AS term_count
    FROM product_words JOIN word_buckets USING (word) GROUP BY ALL
),
bucket_weights AS (
    SELECT bucket::INT AS bucket, count(term_count) AS product_count,
           CASE WHEN product_count < 5 THEN 0
                ELSE ln(((SELECT count(*) FROM deduplicated) + 1) / (product_count + 1)) END AS idf
    FROM range(500) AS _(bucket) LEFT JOIN term_counts USING (bucket) GROUP BY 1
),
cells AS (SELECT *, term_count * idf AS weight FROM term_counts JOIN bucket_weights USING (bucket))
"""

TFIDF_FEATURES = f"""
WITH {INDEX_CTES}, {_HASH_BUCKET_CTES}
SELECT category, raw_title, bucket, term_count, weight FROM cells
"""

BUCKET_WEIGHTS = f"""
WITH {INDEX_CTES}, {_HASH_BUCKET_CTES},
uses AS (
    SELECT bucket, word, count(*) AS n
    FROM product_words JOIN word_buckets USING (word) GROUP BY ALL
)
SELECT bucket, product_count, idf, count(word) AS word_count,
       coalesce(sum(n), 0)::BIGINT AS occurrences, first(word ORDER BY n DESC, word) AS top_word,
       max(n) / sum(n) AS top_word_share
FROM bucket_weights LEFT JOIN uses USING (bucket) GROUP BY bucket, product_count, idf
"""

CATEGORY_OUTLIERS = f"""
WITH {INDEX_CTES}, {_HASH_BUCKET_CTES},
sizes AS (SELECT category, count(*) AS size FROM deduplicated GROUP BY category HAVING size >= 10),
means AS (
    SELECT category, bucket, sum(weight / size) AS mean
    FROM cells JOIN sizes USING (category) GROUP BY ALL
),
lengths AS (SELECT category, sqrt(sum(mean * mean)) AS mean_length FROM means GROUP BY category),
cosines AS (
    SELECT category, raw_title, sku_id,
           sum(weight * mean) / sqrt(sum(weight * weight)) / any_value(mean_length) AS similarity
    FROM cells JOIN means USING (category, bucket) JOIN lengths USING (category)
    WHERE weight > 0 GROUP BY ALL
)
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY round(similarity, 9), raw_title))::INT
           AS place,
       raw_title, sku_id, similarity
FROM cosines QUALIFY place <= 3
"""
