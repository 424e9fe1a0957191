"""Exceptions raised by martloom jobs."""


class MartloomError(Exception):
    """Base class for martloom errors."""


class ConfigurationError(MartloomError):
    """A required setting is missing or invalid."""


class DeclarationError(MartloomError):
    """A table or mart declaration is invalid."""


class MissingColumnsError(MartloomError):
    """An input is missing a declared column. Raised before anything is written."""


class SourceChangedError(MartloomError):
    """The source was modified during a snapshot, making the snapshot inconsistent."""


class WarehouseError(MartloomError):
    """The state of a warehouse table prevents the job from continuing."""
