-- The bucket of each of tokens(token): MurmurHash3 x86_32 with seed 42, signed, modulo 20000.
WITH encoded AS (
    SELECT token, octet_length(encode(token)) AS n_bytes,
           [('0x' || b)::UBIGINT FOR b IN regexp_extract_all(hex(encode(token)), '..')]
               || [0, 0, 0, 0]::UBIGINT[] AS b
    FROM (SELECT DISTINCT token FROM tokens)
), blocks AS (
    SELECT token, n_bytes,
           [(b[i] + (b[i + 1] << 8) + (b[i + 2] << 16) + (b[i + 3] << 24)) * 3432918353 % 4294967296
            FOR i IN range(1, n_bytes + 2, 4)] AS k
    FROM encoded
), mixed AS (
    SELECT token, n_bytes,
           [(((x << 15) % 4294967296 | (x >> 17)) * 461845907 % 4294967296)::UBIGINT FOR x IN k] AS k
    FROM blocks
), folded AS (
    SELECT token, xor(xor(k[-1], n_bytes::UBIGINT), list_reduce(
               [42::UBIGINT] || k[1:n_bytes // 4],
               lambda h, x: (((xor(h, x) << 13) % 4294967296 | (xor(h, x) >> 19)) * 5 + 3864292196)
                            % 4294967296)) AS h0
    FROM mixed
), finished AS (
    SELECT token,
           xor(h0, h0 >> 16) * 2246822507 % 4294967296 AS h1,
           xor(h1, h1 >> 13) * 3266489909 % 4294967296 AS h2,
           xor(h2, h2 >> 16)::BIGINT AS h
    FROM folded
)
SELECT token, (if(h >= 2147483648, h - 4294967296, h) % 20000 + 20000) % 20000 AS bucket
FROM finished
