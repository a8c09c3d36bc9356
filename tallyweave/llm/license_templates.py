"""Text templates for the names, notices and grant clauses of common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text pattern that identifies the license ``label``.

    A match must contain all ``key_phrases`` verbatim, and each must be part of ``text``. Some of
    the remaining words may differ. If there are no key phrases, the whole text must match.
    """

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Names of the three most common licenses.
BASE_TEMPLATES = (
    Template("mit-name", "mit", "MIT License"),
    Template("apache-name", "apache", "Apache License"),
    Template("gpl-name", "gpl", "General Public License"),
)

# Additional names and SPDX tags, followed by excerpts from published license texts and notices.
TEMPLATES = (
    *BASE_TEMPLATES,
    Template("lgpl-name", "lgpl", "Lesser General Public License"),
    Template("lgpl-old-name", "lgpl", "Library General Public License"),
    Template("agpl-name", "agpl", "Affero General Public License"),
    Template("gpl-short-name", "gpl", "GNU GPL"),
    Template("mpl-name", "mpl", "Mozilla Public License"),
    Template("epl-name", "epl", "Eclipse Public License"),
    Template("bsd-name", "bsd", "BSD License"),
    Template("bsd-2-name", "bsd", "BSD 2-Clause"),
    Template("bsd-3-name", "bsd", "BSD 3-Clause"),
    Template("isc-name", "isc", "ISC License"),
    Template("boost-name", "boost", "Boost Software License"),
    Template("cc-by-name", "cc-by", "CC BY 4.0"),
    Template("cc-by-3-name", "cc-by", "CC BY 3.0"),
    Template("cc-by-sa-name", "cc-by-sa", "CC BY-SA"),
    Template("cc-by-nc-name", "cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd-name", "cc-by-nd", "CC BY-ND"),
    Template("cc0-name", "cc0", "CC0 1.0"),
    Template("cc-by-long-name", "cc-by", "Creative Commons Attribution 4.0"),
    Template(
        "cc-by-sa-long-name", "cc-by-sa", "Creative Commons Attribution-ShareAlike"
    ),
    Template(
        "cc-by-nc-long-name", "cc-by-nc", "Creative Commons Attribution-NonCommercial"
    ),
    Template(
        "cc-by-nd-long-name", "cc-by-nd", "Creative Commons Attribution-NoDerivatives"
    ),
    Template("reserved", "all-rights-reserved", "All rights reserved"),
    Template("mit-spdx", "mit", "SPDX-License-Identifier: MIT"),
    Template("apache-spdx", "apache", "SPDX-License-Identifier: Apache"),
    Template("gpl-spdx", "gpl", "SPDX-License-Identifier: GPL"),
    Template("lgpl-spdx", "lgpl", "SPDX-License-Identifier: LGPL"),
    Template("agpl-spdx", "agpl", "SPDX-License-Identifier: AGPL"),
    Template("mpl-spdx", "mpl", "SPDX-License-Identifier: MPL"),
    Template(
        "mit-grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("is hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "apache-notice",
        "apache",
        "Licensed under the Apache License, Version 2.0",
        ("Apache", "2.0"),
    ),
    Template(
        "apache-grant",
        "apache",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, "
        "royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of",
        ("hereby grants", "irrevocable copyright"),
    ),
    Template(
        "gpl-notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        ("you can redistribute it", "GNU General Public"),
    ),
    Template(
        "bsd-grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc-grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mpl-notice",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("is subject to", "Mozilla Public"),
    ),
    Template(
        "zlib-grant",
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely",
        ("is granted to anyone", "including commercial applications"),
    ),
    Template(
        "unlicense-dedication",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)
