-- All ordered pairs of match names at most two edits apart, by comparing every pair of similar length.
-- levenshtein counts bytes, so a pair's characters are first renamed to single bytes.
-- uses: match_names
WITH names AS (
    SELECT DISTINCT name, string_split(name, '') AS letters FROM match_names
), pairs AS (
    SELECT a.name AS name_a, b.name AS name_b, array_to_string(list_distinct(a.letters || b.letters), '') AS alphabet
    FROM names a JOIN names b ON length(b.name) BETWEEN length(a.name) - 2 AND length(a.name) + 2
    WHERE levenshtein(a.name, b.name) <= 8
), bytes AS (
    SELECT array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS single
)
SELECT name_a, name_b,
       levenshtein(translate(name_a, alphabet, single), translate(name_b, alphabet, single))::INTEGER AS distance
FROM pairs, bytes
WHERE distance <= 2
