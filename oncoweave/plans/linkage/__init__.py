"""Jobs that link sequencing libraries to their specimens and receptor results."""
