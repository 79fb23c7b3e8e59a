"""Text templates for detecting common licences, keyed by SPDX identifier."""

PROPRIETARY = "LicenseRef-proprietary"
SPDX_TAG = "SPDX-License-Identifier:"

# Aliases used for each licence in one-line notices, in addition to its SPDX identifier.
_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "Zlib": ["the zlib License"],
    "PSF-2.0": ["the Python Software Foundation License Version 2"],
    "EPL-1.0": ["the Eclipse Public License v 1.0"],
    "EPL-2.0": ["the Eclipse Public License v 2.0"],
    "MPL-1.1": ["the Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "GPL-1.0": ["the GNU General Public License, version 1"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "LGPL-2.0": ["the GNU Library General Public License, version 2"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPLv3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    "GFDL-1.2": ["the GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["the GNU Free Documentation License, Version 1.3"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": ["a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": [
        "a Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "a Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-NC-4.0": [
        "a Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-NC-SA-4.0": [
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    ],
    "CC-BY-NC-ND-4.0": [
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
    ],
}
# Format strings for one-line notices. The name alone also matches the title of the full licence text.
_NOTICES = (
    "{}",
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
)

# The published texts of the short licences, and the standard file headers of the long ones.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
"""
_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS
OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""
_APACHE_TERMS = """Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
License for the specific language governing permissions and limitations under the License."""
_APACHE_CONTRIBUTED = """The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you
may not use this file except in compliance with the License."""
_ZLIB_GRANT = """Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:"""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""
_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""

_TEXTS = {
    "MIT": [_MIT_GRANT, _MIT_GRANT + _MIT_TERMS],
    "ISC": [_ISC_GRANT],
    "BSD-2-Clause": [_BSD.format(third_clause="")],
    "BSD-3-Clause": [_BSD.format(third_clause=_BSD_THIRD_CLAUSE), _BSD_THIRD_CLAUSE],
    "Apache-2.0": [
        *(_APACHE_GRANT, _APACHE_GRANT + _APACHE_TERMS, _APACHE_CONTRIBUTED),
        "Apache License Version 2.0, January 2004",
    ],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "Zlib": [_ZLIB_GRANT],
    "MPL-2.0": [_MOZILLA],
    "GPL-1.0": [
        _GNU_GRANT.format("General", 1),
        "GNU General Public License Version 1, February 1989",
    ],
    "GPL-2.0": [
        _GNU_GRANT.format("General", 2),
        "GNU General Public License Version 2, June 1991",
    ],
    "GPL-3.0": [
        _GNU_GRANT.format("General", 3),
        "GNU General Public License Version 3, 29 June 2007",
    ],
    "LGPL-2.0": [
        _GNU_GRANT.format("Library General", 2),
        "GNU Library General Public License Version 2, June 1991",
    ],
    "LGPL-2.1": [
        _GNU_GRANT.format("Lesser General", 2.1),
        "GNU Lesser General Public License Version 2.1, February 1999",
    ],
    "LGPL-3.0": [
        _GNU_GRANT.format("Lesser General", 3),
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ],
    "AGPL-3.0": [
        _GNU_GRANT.format("Affero General", 3),
        "GNU Affero General Public License Version 3, 19 November 2007",
    ],
    "GFDL-1.2": ["GNU Free Documentation License Version 1.2, November 2002"],
    "GFDL-1.3": ["GNU Free Documentation License Version 1.3, 3 November 2008"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

TEMPLATES = {
    spdx_id: [
        f"{SPDX_TAG} {spdx_id}",
        *(notice.format(spdx_id) for notice in _NOTICES[1:]),
        *(notice.format(name) for name in names for notice in _NOTICES),
        *_TEXTS.get(spdx_id, []),
    ]
    for spdx_id, names in _NAMES.items()
} | {PROPRIETARY: ["All rights reserved.", "Proprietary and confidential."]}
