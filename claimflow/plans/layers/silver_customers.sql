-- Customers with the first two words of their name capitalized, a birth date and an address.
SELECT
    customer_id,
    CASE WHEN regexp_full_match(date_of_birth, '\d\d-\d\d-\d{4}') AND date_of_birth NOT LIKE '%0000'
        THEN CAST(try_strptime(date_of_birth, '%d-%m-%Y') AS DATE)
    END AS date_of_birth,
    borough,
    zip_code,
    upper(substr(words[1], 1, 1)) || lower(substr(words[1], 2)) AS firstname,
    upper(substr(words[2], 1, 1)) || lower(substr(words[2], 2)) AS lastname,
    borough || ', ' || zip_code AS address
FROM (
    SELECT *, string_split(
        CASE WHEN len(parts) = 2 THEN trim(parts[2], ' ') || ' ' || trim(parts[1], ' ')
            ELSE trim("name", ' ')
        END, ' ') AS words
    FROM (SELECT *, string_split("name", ',') AS parts FROM customers)
)
