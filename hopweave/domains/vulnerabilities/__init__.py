"""Published vulnerabilities and per-machine scanner findings.

Input: the downloads of kind `cve` in `intel_files`, and the cloud inventory, including its `Findings` table.
"""
