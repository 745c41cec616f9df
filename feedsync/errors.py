"""Input errors that abort a job before it writes any output."""


class InputError(ValueError):
    """A job received input that it cannot load."""


class BadPageError(InputError):
    """A feed page could not be decoded in strict mode."""


class MissingFieldsError(InputError):
    """A table or CRM object is missing fields required by an import mapping."""

    def __init__(self, object_name: str, names: list[str]):
        super().__init__(f"{object_name} lacks mapped fields: {', '.join(names)}")
        self.names = names
