"""Exception types raised by clickloom jobs."""


class ClickloomError(Exception):
    """Base class for all errors raised by this library."""


class ConfigurationError(ClickloomError, ValueError):
    """A job setting is invalid or unsupported."""


class MissingInputError(ClickloomError, FileNotFoundError):
    """An input path or a saved artifact does not exist."""


class InvalidInputError(ClickloomError, ValueError):
    """The input data is invalid, e.g. malformed lines in a strict load or an empty training set."""


class ArtifactError(ClickloomError, ValueError):
    """A saved preprocessor, model or training state is incompatible with the job loading it."""


class NotFittedError(ClickloomError, RuntimeError):
    """A preprocessor or model was used before it was fitted or loaded."""
