"""The unaltered standard notices of the known licences, as they stand in source files."""

import pytest

from riskroll.llm import licences

GNU = """    This {work} is free software{a} you can redistribute it and/or modify
    it under the terms of the GNU {name} Public License as published by
    the Free Software Foundation{b} either version {version} of the License, or
    (at your option) any later version.

    It is distributed in the hope that it will be useful."""

MIT = """Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""

NAMES = """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""

NOTICES = [
    ("GPL-2.0-or-later", GNU.format(work="program", a=";", name="General", b=";", version=2)),
    ("GPL-3.0-or-later", GNU.format(work="program", a=":", name="General", b=",", version=3)),
    ("LGPL-2.1-or-later", GNU.format(work="library", a=";", name="Lesser General", b=";", version=2.1)),
    ("AGPL-3.0-or-later", GNU.format(work="program", a=":", name="Affero General", b=", ", version=3)),
    ("GPL-2.0-only", "/*\n * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as\n"
                     " * published by the Free Software Foundation; version 2 of the License.\n */"),
    ("MPL-2.0", "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n"
                " * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"),
    ("MIT", MIT),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + NAMES),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
            "copyright notice and this permission notice appear in all copies."),
    ("Apache-2.0", "# Licensed under the Apache License, Version 2.0 (the \"License\");\n# you may not use this file except in compliance with the License.\n"
                   "# You may obtain a copy of the License at\n#\n#     http://www.apache.org/licenses/LICENSE-2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and redistribute it\n"
             "freely, subject to the following restrictions:\n\n1. The origin must not be misrepresented."),
    ("BSL-1.0", "// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file LICENSE_1_0.txt)"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("MIT", "// SPDX-License-Identifier: MIT\n#include <stdio.h>\nint main() {}"),
    ("GPL-2.0-or-later", "/* SPDX-License-Identifier: GPL-2.0-or-later */\nint x;"),
    (None, "The identifier is MIT. Version 2 of the License was discussed; you can redistribute flyers."),
]


def test_standard_notices(spark):
    rows = [(i, text) for i, (_, text) in enumerate(NOTICES)]
    rows += [(100, NOTICES[0][1] + "\n\n" + MIT), (100, NOTICES[0][1] + "\n\n" + MIT), (101, "word " * 200_000 + "\n\n" + MIT)]
    got = [r.licences for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()]
    assert got[:len(NOTICES)] == [[name] if name else [] for name, _ in NOTICES]
    assert got[len(NOTICES):] == [["MIT", "GPL-2.0-or-later"]] * 2 + [["MIT"]]


@pytest.mark.parametrize("licence, run", licences.RULES)
def test_rules_use_known_sentences(licence, run):
    assert set(run) <= set(licences.SENTENCES.values())
