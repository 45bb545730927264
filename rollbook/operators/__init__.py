"""DataFrame -> DataFrame operators of the attendance service."""
