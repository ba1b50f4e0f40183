-- Members whose name or email contains 'ka' in any case, with initials of the first two words.
WITH m AS (
  SELECT id, name, email,
         list_filter(regexp_split_to_array(trim(coalesce(name, ''), E' \t\n\r'), '\s+'), lambda w: w <> '') AS words
  FROM members
  WHERE contains(lower(coalesce(name, '')), 'ka') OR contains(lower(coalesce(email, '')), 'ka')
)
SELECT id, name, email,
       CASE WHEN len(words) > 0 THEN array_to_string(list_transform(words[1:2], lambda w: upper(w[1])), '') ELSE '?' END AS initials
FROM m
