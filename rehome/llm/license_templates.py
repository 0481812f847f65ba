"""Default phrases and templates for license detection."""

# Phrases that explicitly state license terms, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Creative Commons labels, mapped to the variants of the suffix that follows "Attribution" in their notices.
CREATIVE_COMMONS = {
    "cc-by": ("",),
    "cc-by-nc": ("NonCommercial", "Non-Commercial"),
    "cc-by-nc-nd": (
        "NonCommercial-NoDerivatives",
        "NonCommercial-NoDerivs",
        "Noncommercial-No Derivative Works",
        "Non-Commercial-No Derivatives",
    ),
    "cc-by-nc-sa": (
        "NonCommercial-ShareAlike",
        "Noncommercial-Share Alike",
        "Non-Commercial-Share Alike",
    ),
    "cc-by-nd": ("NoDerivatives", "NoDerivs", "No Derivative Works", "No Derivatives"),
    "cc-by-sa": ("ShareAlike", "Share Alike"),
}

GNU_LICENSES = {
    "agpl": "GNU Affero General Public License",
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
}

GNU_NOTICES = (
    "under the {}",
    "under the terms of the {}",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by"
    " the Free Software Foundation",
)

# (label, text) pairs covering common notice wordings and the opening sentences of the licenses themselves.
TEMPLATES = (
    *[
        (label, f"Creative Commons Attribution {suffix}")
        for label, suffixes in CREATIVE_COMMONS.items()
        for suffix in suffixes
    ],
    *[(label, f"under {label}") for label in CREATIVE_COMMONS],
    *[
        (label, notice.format(name))
        for label, name in GNU_LICENSES.items()
        for notice in GNU_NOTICES
    ],
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        " distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met: Redistributions of source code must retain the above copyright"
        " notice, this list of conditions and the following disclaimer.",
    ),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the Software), to deal in the Software without restriction",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "reserved",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means"
        " without the prior written permission of the publisher",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
