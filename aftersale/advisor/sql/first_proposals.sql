SELECT DISTINCT ON (policy_id) * FROM policy_proposals WHERE entry_kind = 'proposal' ORDER BY entered_at, entry_id
