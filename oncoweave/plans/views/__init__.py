"""Typed, decoded views of the study tables, used as job inputs."""
