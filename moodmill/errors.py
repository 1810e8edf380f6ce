"""Exceptions that callers are expected to handle."""


class MoodmillError(Exception):
    """Base class for all moodmill errors."""


class NoReleaseError(MoodmillError):
    """The release requested for scoring does not exist."""


class TrainingError(MoodmillError):
    """The corpus is unusable for training, or training diverged."""


class TooLargeError(MoodmillError):
    """A table that must fit in memory, such as a stop word list, exceeds the size limit."""
