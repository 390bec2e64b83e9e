"""Custom exceptions raised by the library."""


class InputError(ValueError):
    """A path, setting or input file is invalid. Raised before a job makes any changes."""


class ConcurrentChangeError(RuntimeError):
    """A concurrent job replaced files that this change depends on. The change was not committed."""
