"""Test licence detection using notices abridged and assembled as test data."""

from billgauge.llm.licenses import scan_licenses
from tests.llm.made_up import collect_sorted_by_id, make_documents_df

MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this work.",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.',
]
BSD = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are "
    "permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. No name may be used to endorse or promote products derived from this software.",
]
RESERVED = "LicenseRef-All-Rights-Reserved"
CASES = {
    None: ([], None),
    "": ([], None),
    "Nothing to see here, subject closed.": ([], None),
    "Released under the MIT License.": (["MIT"], "permissive"),
    "Text. Licensed under the Apache License, Version 2.0.\nMore": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "restricted"),
    "LICENCED under a Creative Commons Attribution-ShareAlike 3.0 licence": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "# you can redistribute it and/or modify it under the terms of the GNU Lesser General\n"
    "# Public License as published by the Free Software Foundation; either version 2.1 of the\n"
    "# License, or (at your option) any later version.": (
        ["LGPL-2.1-or-later"],
        "weak_copyleft",
    ),
    "It is subject to the terms of the Mozilla Public License, v. 2.0. If not, ask.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "// SPDX-License-Identifier: GPL-2.0+\nint x;\nLicense: MIT": (
        ["GPL-2.0-or-later", "MIT"],
        "copyleft",
    ),
    "All rights reserved.": ([RESERVED], "reserved"),
    "\n\n".join(MIT): (["MIT"], "permissive"),
    "\n\n".join(MIT[::2]): (["MIT-0"], "permissive"),
    "\n\n".join(MIT[::-1]): ([], "unknown"),
    "\n * ".join(["All rights reserved.", *BSD]): (
        [RESERVED, "BSD-3-Clause"],
        "permissive",
    ),
    "\n".join(BSD[:3]): (["BSD-2-Clause"], "permissive"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "I like the Apache License, Version 2.0.": ([], "unknown"),
    "word " * 300_000 + "Released under the MIT License. " * 2: (["MIT"], "permissive"),
}


def test_detects_licenses_from_notices_and_full_texts_but_not_mentions(spark):
    rows = collect_sorted_by_id(scan_licenses(make_documents_df(spark, list(CASES))))
    assert [(row.licenses, row.category) for row in rows] == list(CASES.values())
