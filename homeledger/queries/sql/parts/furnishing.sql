SELECT fragment_id, currency, fetched_as,
       CASE WHEN wording IS NULL THEN 'Unknown'
            WHEN lower(wording) IN ('yes', 'furnish') THEN 'Furnished'
            WHEN lower(wording) IN ('full furnished', 'fully', 'full furnish', 'full')
                THEN 'Fully Furnished'
            WHEN lower(wording) IN ('no furnish', 'no', 'un-furnish') THEN 'Unfurnished'
            WHEN lower(wording) IN ('semi', 'semi-furnished', 'semi frunished', 'semi furnish')
                THEN 'Semi Furnished'
            ELSE array_to_string(
                [upper(word[1]) || lower(word[2:]) FOR word IN string_split(wording, ' ')], ' ')
       END AS furnished
FROM (SELECT *, regexp_replace(furniture, {{outer_space}}, '', 'g') AS wording FROM page_fields)
