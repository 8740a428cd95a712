"""DuckDB SQL that states what some jobs return, over the tables
registered as views under their names. The tests compare each job with its
statement."""

from arachne.plans.jobs_sql import ORACLE_SQL

__all__ = ["ORACLE_SQL"]
