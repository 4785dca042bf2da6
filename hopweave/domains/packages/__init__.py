"""Package registry analysis: dependencies, vulnerabilities, builds and deployments.

Input: `packages` has one row per `package_name`, with a `kind` of package or service and the array columns
`dependencies`, `maintainers`, `severities`, `builds` and `deployments`.
"""
