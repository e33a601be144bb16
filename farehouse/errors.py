"""Exceptions raised when a job cannot continue."""


class JobError(Exception):
    """A job failed because of its input. The failing step has not modified any table."""


class SourceUnavailable(JobError):
    """There are no files to load."""


class MissingTable(JobError):
    """A job needs a table that has not been built yet."""


class RejectedInput(JobError):
    """A job cannot process its input, or strict mode rejected data that would otherwise be quarantined."""


class RulesFailed(JobError):
    """At least one data test found failures."""


class ConcurrentModification(JobError):
    """Another job modified the same table first. The job is safe to retry."""
