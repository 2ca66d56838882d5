"""Racing analyses, implemented as DataFrame transformations."""
