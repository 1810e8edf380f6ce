"""Text templates for detecting common licenses, keyed by SPDX identifier.

Words in [[double brackets]] distinguish a license from similar ones and are all required to match.
"""

from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"

# Common names for each license. If a name has no brackets, all of its words are required.
_LICENSE_NAMES = {
    "MIT": ["[[MIT]] License"],
    "ISC": ["[[ISC]] License"],
    "Apache-2.0": ["[[Apache]] License, Version [[2.0]]", "[[Apache 2.0]] License"],
    "BSD-2-Clause": ["[[BSD 2-Clause]] License", "[[Simplified BSD]] License"],
    "BSD-3-Clause": ["[[BSD 3-Clause]] License", "[[New BSD]] License"],
    "GPL-2.0": ["[[GNU General]] Public License, [[version 2]]", "GPLv2"],
    "GPL-3.0": ["[[GNU General]] Public License, [[version 3]]", "GPLv3"],
    "LGPL-2.1": ["GNU [[Lesser General]] Public License, version [[2.1]]"],
    "LGPL-3.0": ["GNU [[Lesser General]] Public License, [[version 3]]", "LGPLv3"],
    "AGPL-3.0": ["GNU [[Affero General]] Public License, [[version 3]]", "AGPLv3"],
    "MPL-2.0": ["[[Mozilla Public]] License, version [[2.0]]"],
    "EPL-2.0": ["[[Eclipse Public]] License [[2.0]]"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ],
}
# Formats for one-line notices that contain a license name.
_NOTICE_TEMPLATES = [
    "{}",
    "Licensed under the {}",
    "This work is licensed under the {}",
    "Released under the {}",
]

# Grant clauses from the license texts and their standard file headers.
_GNU_TEMPLATE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the [[GNU {}]] Public License as published by the Free Software Foundation, either"
    " [[version {}]] of the License, or (at your option) any later version."
)
_BSD_TEMPLATE = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_GRANTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ),
    "Apache-2.0": (
        'Licensed under the [[Apache]] License, Version [[2.0]] (the "License"); you may not use'
        " this file except in compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_TEMPLATE,
    "BSD-3-Clause": (
        f"{_BSD_TEMPLATE} Neither the name of the copyright holder nor the names of its contributors may be"
        " used to [[endorse or promote]] products derived from this software without specific"
        " prior written permission."
    ),
    "GPL-2.0": _GNU_TEMPLATE.format("General", "2"),
    "GPL-3.0": _GNU_TEMPLATE.format("General", "3"),
    "LGPL-2.1": _GNU_TEMPLATE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_TEMPLATE.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_TEMPLATE.format("Affero General", "3"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the [[Mozilla Public]] License, v."
        " [[2.0]]. If a copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "[[All rights reserved]].",
}


def common_templates() -> Iterator[tuple[str, str]]:
    """Yield (license, text) for every built-in template."""
    yield from _GRANTS.items()
    for spdx_id, names in _LICENSE_NAMES.items():
        yield spdx_id, f"SPDX-License-Identifier: [[{spdx_id}]]"
        bracketed_names = [name if "[[" in name else f"[[{name}]]" for name in names]
        yield from (
            (spdx_id, notice.format(name))
            for name in bracketed_names
            for notice in _NOTICE_TEMPLATES
        )
