-- The requests that route_support_questions must route.
SELECT request_id, tagged_intent: intent FROM support_requests WHERE asked_at >= '2026-04-10'
