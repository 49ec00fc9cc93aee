"""User-facing exceptions for problems with a job's inputs."""


class JobError(Exception):
    """Raised when a job cannot start or continue."""


class MissingInputError(JobError, FileNotFoundError):
    """Raised when nothing is found at a required input path."""


class UnusableInputError(JobError):
    """Raised when an input exists but is empty, partially written or otherwise invalid."""
