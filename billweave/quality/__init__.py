"""Data checks, audits and reconciliations that decide whether a build may be published."""
