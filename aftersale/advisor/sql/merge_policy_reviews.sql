WITH decisions AS (
    SELECT DISTINCT ON (policy_id) policy_id, decision: review_status, reviewed_by: author, reviewed_at: entered_at
    FROM policy_proposals
    WHERE entry_kind = 'review' AND review_status IN ('approved', 'rejected', 'implemented')
    ORDER BY entered_at DESC, entry_id DESC
)
SELECT policy_id, product_category, proposed_at: entered_at, proposed_return_window_days,
    status: ifnull(decision, 'proposed'), reviewed_by, reviewed_at
FROM ${first_proposals} LEFT JOIN decisions USING (policy_id)
