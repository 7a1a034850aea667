"""Templates of common licence notices (short statements and standard headers), keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator

_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_HEADERS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The "
        "above copyright notice and this permission notice shall be included in all copies or substantial portions of "
        "the Software. The Software is provided as is, without warranty of any kind."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0. Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        "an as is basis, without warranties or conditions of any kind, either express or implied. See the License for "
        "the specific language governing permissions and limitations under the License."
    ),
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": (
        f"{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at mozilla.org/MPL/2.0."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}
_GNU_TITLES = {
    "GPL-2.0": "GNU General Public License",
    "GPL-3.0": "GNU General Public License",
    "LGPL-2.1": "GNU Lesser General Public License",
    "LGPL-3.0": "GNU Lesser General Public License",
    "AGPL-3.0": "GNU Affero General Public License",
}
_TITLES = {
    "MIT": "MIT License",
    "ISC": "ISC License",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
    "CC0-1.0": "Creative Commons CC0 1.0 Universal Public Domain Dedication",
}
_CREATIVE_COMMONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CONDITIONS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}

# "All rights reserved" often appears above an actual licence, which takes precedence.
FALLBACK_LICENSES = ("LicenseRef-All-Rights-Reserved",)


def standard_notices() -> Iterator[tuple[str, str]]:
    """Yield ``(license, text)`` pairs. Most licences have several notices."""
    yield from _HEADERS.items()
    titles = dict(_TITLES)
    for spdx_id, title in _GNU_TITLES.items():
        version = spdx_id.split("-")[1].removesuffix(".0")
        titles[spdx_id] = f"{title}, version {version}"
        grant = (
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} "
            f"as published by the Free Software Foundation, either version {version} of the License, or (at your "
            "option) any later version. This program is distributed in the hope that it will be useful, but without "
            "any warranty; without even the implied warranty of merchantability or fitness for a particular purpose."
        )
        yield spdx_id, grant
    for code in _CREATIVE_COMMONS:
        conditions = "-".join(_CONDITIONS[part] for part in code.split("-"))
        titles[f"CC-{code}-4.0"] = (
            f"Creative Commons {conditions} 4.0 International License"
        )
    for spdx_id, title in titles.items():
        yield spdx_id, f"Licensed under the {title}."
        yield spdx_id, f"Released under the {title}."
        yield spdx_id, f"Licensed under {spdx_id}."
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
