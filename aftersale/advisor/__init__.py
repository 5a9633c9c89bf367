"""Return policy advisor: category reports, policy drafting, compliance checks and proposal history."""
