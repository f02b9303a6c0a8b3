WITH judged AS (
    SELECT *, [
        CASE WHEN n_words < 50 THEN 'too_few_words' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repeated_phrases' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'many_symbols' END,
        CASE WHEN 10 * n_dup_lines > 3 * n_lines THEN 'repeated_lines' END,
        CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 12 * n_words THEN 'odd_word_length' END,
        CASE WHEN 5 * n_upper_case > 2 * word_chars THEN 'mostly_upper_case' END,
        CASE WHEN 5 * n_digits > 2 * word_chars THEN 'mostly_digits' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'mostly_repeated_lines' END
    ] AS failures,
    [name FOR name IN failures IF name <> 'repeated_lines'] AS enforced
    FROM ${text_measurements}
)
SELECT * EXCLUDE (failures, enforced),
       list_sum([CASE WHEN failures[place + 1] IS NULL THEN 0 ELSE 1 << place END FOR place IN range(8)])::BIGINT
           AS failure_bits,
       failures[1] IS NOT NULL OR failures[2] IS NOT NULL AS base_failed,
       len(enforced) = 0 AS kept,
       '3' AS policy_version,
       coalesce(array_to_string(enforced, ','), '') AS failed_rules
FROM judged
