"""Jobs that process saved responses from the study server."""
