"""Session-to-user feature engineering: the base table, per-user feature tables and personas.

Each feature builder accepts either a `Cohort`, to cover its active users, or any session-level
DataFrame with a user_id column, to cover all of its users.
"""
