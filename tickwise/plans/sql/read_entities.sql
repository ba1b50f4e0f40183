-- Stored members with null tags read as empty lists.
SELECT id, name, email, coalesce(tags, []::VARCHAR[]) AS tags FROM members
