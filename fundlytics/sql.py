"""Reference SQL of the queries (see ``fundlytics.plans.reference``)."""

from fundlytics.plans.reference import reference_sql, statement

__all__ = ["reference_sql", "statement"]
