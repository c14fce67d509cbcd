"""Text templates for licence detection. ``{{...}}`` marks a mandatory key phrase."""

# The names of the four licence families.
FAMILY_PHRASES = (
    ("gpl", "{{GNU General Public License}}"),
    ("apache", "{{Apache License}}"),
    ("cc-by", "{{CC BY}}"),
    ("mit", "{{MIT License}}"),
)

# Titles of specific licences and excerpts from their official notices.
NOTICES = (
    ("agpl", "{{GNU Affero General Public License}}"),
    ("all-rights-reserved", "{{All rights reserved}}"),
    ("apache-2.0", "Licensed under the {{Apache License}}, Version {{2.0}}"),
    ("apache-2.0", "{{SPDX-License-Identifier: Apache-2.0}}"),
    (
        "bsd",
        "{{Redistribution and use}} in {{source and binary forms}}, with or without modification, "
        "are permitted provided that the following conditions are met",
    ),
    (
        "cc-by",
        "licensed under a {{Creative Commons Attribution 4.0}} International License",
    ),
    ("cc-by-nc", "{{CC BY-NC}}"),
    ("cc-by-nc", "{{Creative Commons Attribution-NonCommercial}}"),
    ("cc-by-nd", "{{CC BY-ND}}"),
    ("cc-by-sa", "{{CC BY-SA}}"),
    ("cc-by-sa", "{{Creative Commons Attribution-ShareAlike}}"),
    ("cc0", "{{CC0 1.0}}"),
    ("gpl-2.0", "the {{GNU General Public License, version 2}}"),
    ("gpl-3.0", "the {{GNU General Public License, version 3}}"),
    (
        "gpl-2.0",
        "under the terms of the {{GNU General Public License}} as published by the Free Software "
        "Foundation; either {{version 2}} of the License",
    ),
    (
        "gpl-3.0",
        "under the terms of the {{GNU General Public License}} as published by the Free Software "
        "Foundation, either {{version 3}} of the License",
    ),
    (
        "isc",
        "{{Permission to use, copy, modify}}, and/or distribute this software for any purpose "
        "{{with or without fee}} is hereby granted",
    ),
    ("lgpl", "{{GNU Lesser General Public License}}"),
    (
        "mit",
        "{{Permission is hereby granted, free of charge}}, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    ("mit", "{{SPDX-License-Identifier: MIT}}"),
    ("mpl-2.0", "subject to the terms of the {{Mozilla Public License}}, v. {{2.0}}"),
    (
        "unlicense",
        "This is {{free and unencumbered software}} released into the {{public domain}}",
    ),
)
