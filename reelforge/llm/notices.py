"""Default notices for licence scanning."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A ``wording`` that indicates the licence ``label`` when matched within ``max_edits`` character edits.

    Notices of different licences can be nearly identical, so a match must also contain ``name``, the
    distinguishing substring, with at most one edit per six characters.
    """

    label: str
    wording: str
    max_edits: int = 0
    name: str = ""


# Licence names, matched anywhere in the text with no edits allowed.
LICENSE_NAMES = (
    Notice("mit", "MIT License"),
    Notice("apache", "Apache License"),
    Notice("gpl", "General Public License"),
)

# Short phrases from the standard headers of public licences, plus "All rights reserved".
SHORT_NOTICES = (
    Notice("mit", "under the MIT License", 2, "MIT"),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        6,
    ),
    Notice("apache", "under the Apache License", 2, "Apache"),
    Notice("apache", "Apache License, Version 2.0", 2, "Apache"),
    Notice("gpl", "GNU General Public License", 2),
    Notice("lgpl", "GNU Lesser General Public License", 3, "Lesser"),
    Notice("agpl", "GNU Affero General Public License", 3, "Affero"),
    Notice("gfdl", "GNU Free Documentation License", 3),
    Notice("mpl", "Mozilla Public License", 2, "Mozilla"),
    Notice("epl", "Eclipse Public License", 2, "Eclipse"),
    Notice("bsd", "under the BSD License", 2, "BSD"),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification",
        6,
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
        6,
    ),
    Notice(
        "unlicense", "free and unencumbered software released into the public domain", 5
    ),
    Notice("cc0", "CC0 1.0 Universal", 1, "CC0"),
    Notice("cc-by", "under CC BY 4.0", 1, "CC BY 4"),
    Notice("cc-by", "Creative Commons Attribution 4.0", 3, "4.0"),
    Notice("cc-by-sa", "Licensed under CC BY-SA", 2, "BY-SA"),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike", 3, "ShareAlike"),
    Notice("cc-by-nc", "Licensed under CC BY-NC", 2, "BY-NC"),
    Notice(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", 3, "NonCommercial"
    ),
    Notice("cc-by-nd", "Licensed under CC BY-ND", 2, "BY-ND"),
    Notice("proprietary", "All rights reserved", 2),
)
