"""Reference texts used to train the licence classifier and to confirm its predictions."""

# Common one-line notices and excerpts from the public licence texts, by family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license"
        " agreements.",
    ),
    "mit": (
        "Released under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    "bsd": (
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "isc": (
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "gpl": (
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program",
    ),
    "lgpl": (
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "agpl": (
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "mpl": (
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "cc-by": ("https://creativecommons.org/licenses/by/4.0/",),
    "cc-by-sa": ("https://creativecommons.org/licenses/by-sa/4.0/",),
    "cc-by-nc": ("https://creativecommons.org/licenses/by-nc/4.0/",),
    "cc-by-nd": ("https://creativecommons.org/licenses/by-nd/4.0/",),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "https://creativecommons.org/publicdomain/zero/1.0/",
    ),
    "proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Names used to cite each family's licences.
NAMES = {
    "apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "the Apache License",
    ),
    "mit": ("the MIT License", "an MIT license"),
    "bsd": (
        "the BSD 3-Clause License",
        "the BSD License",
        "the Simplified BSD License",
    ),
    "isc": ("the ISC License",),
    "gpl": (
        "the GNU General Public License, version 3",
        "the GNU General Public License",
        "the GNU GPL v2",
        "the GPLv3 license",
    ),
    "lgpl": ("the GNU Lesser General Public License, version 2.1", "the GNU LGPL v3"),
    "agpl": ("the GNU Affero General Public License, version 3", "the GNU AGPL v3"),
    "mpl": ("the Mozilla Public License 2.0", "the MPL 2.0 license"),
    "cc-by": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "cc-by-sa": (
        "CC BY-SA 4.0",
        "the Creative Commons Attribution-ShareAlike 4.0 License",
    ),
    "cc-by-nc": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "cc-by-nd": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 License",
    ),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
}

SPDX_TAG = "SPDX-License-Identifier:"

# Sentence templates that cite a licence by name.
CITATIONS = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "This work is licensed under {}.",
    "This project is licensed under the terms of {}.",
    "Text is available under {}.",
)

# Negative examples that share vocabulary with licence notices.
HARD_NEGATIVES = (
    "You need a license to fish in this lake.",
    "The film was released under a different title.",
    "All seats in the front row are reserved.",
    "Everyone has the same rights under the law.",
    "The museum is open to the general public, free of charge.",
    "They studied at MIT and later worked on the Apache web server.",
    "Version 2.0 of the software is available for download.",
    "This work is the first of its kind in the domain.",
    "Permission to build was granted under certain conditions.",
)
