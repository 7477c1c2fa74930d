"""JSON Schema validation as a single Spark SQL expression over variants.

Supports ``type``, ``enum``, ``const``, ``required``, ``properties``, ``additionalProperties``,
``items``, ``prefixItems``, ``uniqueItems``, ``minimum``, ``maximum`` and their exclusive forms,
``multipleOf``, ``pattern`` (Java regex syntax), the bounds on length, items and properties,
``allOf``, ``anyOf``, ``oneOf``, ``not`` and ``$ref`` to a named part of the same schema, at any
depth. Other validation keywords, such as ``if``, are reported as ``unsupported_keyword`` wherever
they apply. Annotations, such as ``format``, are ignored.
"""

from __future__ import annotations

from functools import partial

from mortgage_risk.functions.sql import literals

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
# A node pairs part of the value with a subschema. `trail` uniquely identifies the node, `branch` is
# the trail of its enclosing combinator alternative, if any, and `followed` lists the references
# resolved since the last descent into the value.
_NODES_TYPE = """array<struct<
    path: string, value: variant, schema: variant,
    trail: string, branch: string, followed: array<string>>>"""
_ERRORS_TYPE = "array<struct<branch: string, text: string>>"
# Maps each combinator keyword to the condition on its number of matching subschemas.
_COMBINATOR_CONDITIONS = {"anyOf": "> 0", "oneOf": "= 1", "not": "= 0"}
# JSON Schema validation keywords that are not implemented.
_UNSUPPORTED_KEYWORDS = """
    if patternProperties propertyNames contains dependencies dependentRequired dependentSchemas
    additionalItems unevaluatedItems unevaluatedProperties $dynamicRef
""".split()
# Use decimals for multipleOf: in binary floating point, 0.3 is not a multiple of 0.1.
_EXACT_DECIMAL_TYPE = "decimal(38, 18)"


def _get_keyword(name: str, sql_type: str) -> str:
    return f"try_variant_get(node.schema, '$.{name}', '{sql_type}')"


def _get_value(sql_type: str) -> str:
    return f"try_variant_get(node.value, '$', '{sql_type}')"


def _get_subschemas(keyword: str) -> str:
    """Build SQL for a keyword's subschema array, or null if absent. ``not`` has one element."""
    if keyword == "not":
        return f"nvl2({_get_keyword(keyword, 'variant')}, array({_get_keyword(keyword, 'variant')}), NULL)"
    return _get_keyword(keyword, _ARRAY)


def _schema_path(keyword: str, index: str = "place") -> str:
    return f"node.trail || '/{keyword}' || {index}"


def _build_node(
    schema: str,
    trail: str,
    path: str = "node.path",
    value: str = "node.value",
    branch: str = "node.branch",
    followed: str = "node.followed",
) -> str:
    return f"""named_struct(
        'path', {path}, 'value', {value}, 'schema', {schema},
        'trail', {trail}, 'branch', {branch}, 'followed', {followed})"""


def _resolve_ref(root_schema: str) -> str:
    """Build SQL that resolves the node's ``$ref`` in ``root_schema``, or null if unresolvable."""
    pointer = _get_keyword("$ref", "string")
    return f"""IF({pointer} RLIKE '^#(/|$)', aggregate(
        regexp_extract_all({pointer}, '/([^/]*)'),
        {root_schema},
        (part, step) -> try_element_at(
            try_variant_get(part, '$', '{_OBJECT}'), replace(replace(step, '~1', '/'), '~0', '~'))
    ), NULL)"""


def _is_out_of_range(expr: str, min_keyword: str, max_keyword: str) -> str:
    """Build a range check. Bounds come first so ``expr`` is not evaluated when they are unset."""
    return f"{_get_keyword(min_keyword, 'double')} > {expr} OR {_get_keyword(max_keyword, 'double')} < {expr}"


def _violates_pattern(string_expr: str) -> str:
    """Build a predicate that is true when a string does not match the node's ``pattern``.

    A pattern that cannot be evaluated matches nothing. ``RLIKE`` is avoided because it would fail
    the job on an invalid pattern or a stack overflow.
    """
    pattern = _get_keyword("pattern", "string")
    java_class = "org.apache.commons.lang3.RegExUtils"
    replaced = (
        f"try_reflect('{java_class}', 'replaceFirst', {string_expr}, {pattern}, '$0!')"
    )
    return f"{pattern} IS NOT NULL AND {string_expr} IS NOT NULL AND ({replaced} <> {string_expr}) IS NOT TRUE"


def _node_errors(root_schema: str) -> str:
    """Build SQL for the validation errors of ``node``, excluding those of its children."""
    json_text = "to_json(node.value)"
    number = f"IF({json_text} RLIKE '^[-0-9]', {_get_value('double')}, NULL)"
    string = f"""IF(startswith({json_text}, '"'), {_get_value("string")}, NULL)"""
    actual_types = f"""
        CASE left({json_text}, 1)
            WHEN '{{' THEN array('object') WHEN '[' THEN array('array')
            WHEN '"' THEN array('string') WHEN 'n' THEN array('null')
            WHEN 't' THEN array('boolean') WHEN 'f' THEN array('boolean')
            ELSE IF({number} % 1 = 0, array('number', 'integer'), array('number'))
        END"""
    allowed_types = f"coalesce({_get_keyword('type', 'array<string>')}, array({_get_keyword('type', 'string')}))"
    enum_values = (
        f"transform({_get_keyword('enum', _ARRAY)}, option -> to_json(option))"
    )
    elements = f"transform({_get_value(_ARRAY)}, element -> to_json(element))"
    property_names = f"map_keys({_get_value(_OBJECT)})"
    divisor = _get_keyword("multipleOf", _EXACT_DECIMAL_TYPE)
    checks = {
        "not_allowed": "to_json(node.schema) = 'false'",
        "wrong_type": f"NOT arrays_overlap({actual_types}, {allowed_types})",
        "wrong_value": f"""
            NOT array_contains({enum_values}, {json_text})
            OR {json_text} <> to_json({_get_keyword("const", "variant")})""",
        "out_of_range": f"""
            {_is_out_of_range(number, "minimum", "maximum")}
            OR {_get_keyword("exclusiveMinimum", "double")} >= {number}
            OR {_get_keyword("exclusiveMaximum", "double")} <= {number}""",
        "wrong_length": f"""
            {_is_out_of_range(f"length({string})", "minLength", "maxLength")}
            OR {_is_out_of_range(f"array_size({_get_value(_ARRAY)})", "minItems", "maxItems")}
            OR {_is_out_of_range(f"array_size({property_names})", "minProperties", "maxProperties")}""",
        "not_a_multiple": f"try_mod({_get_value(_EXACT_DECIMAL_TYPE)}, {divisor}) <> 0 AND {number} IS NOT NULL",
        "wrong_pattern": _violates_pattern(string),
        "repeated_item": f"""
            {_get_keyword("uniqueItems", "boolean")} AND array_distinct({elements}) <> {elements}""",
        "unknown_schema": f"{_get_keyword('$ref', 'string')} IS NOT NULL AND {_resolve_ref(root_schema)} IS NULL",
    }
    check_errors = ", ".join(
        f"IF({condition}, '{name}:' || node.path, NULL)"
        for name, condition in checks.items()
    )
    missing_properties = (
        f"array_except({_get_keyword('required', 'array<string>')}, {property_names})"
    )
    missing_errors = f"transform({missing_properties}, member -> 'missing:' || node.path || '.' || member)"
    messages = f"concat(array_compact(array({check_errors})), coalesce({missing_errors}, array()))"
    errors = f"transform({messages}, fault -> named_struct('branch', node.branch, 'text', fault))"
    # Unsupported keywords are always reported, regardless of which combinator branch they are in.
    keywords = f"map_keys(try_variant_get(node.schema, '$', '{_OBJECT}'))"
    unsupported_error = (
        "named_struct('branch', '', 'text', 'unsupported_keyword:' || node.path)"
    )
    has_unsupported = (
        f"arrays_overlap({keywords}, array({literals(_UNSUPPORTED_KEYWORDS)}))"
    )
    return (
        f"concat({errors}, IF({has_unsupported}, array({unsupported_error}), array()))"
    )


def _member_nodes() -> str:
    """Build SQL for a child node per object member or array element of the node's value."""
    member_schema = f"""coalesce(
        try_element_at({_get_keyword("properties", _OBJECT)}, member.key),
        nvl2({_get_keyword("patternProperties", "variant")}, NULL,
            {_get_keyword("additionalProperties", "variant")}))"""
    build_child = partial(_build_node, trail=_schema_path(""), followed="array()")
    member_node = build_child(
        member_schema, path="node.path || '.' || member.key", value="member.value"
    )
    element_schema = f"""coalesce(
        get({_get_keyword("prefixItems", _ARRAY)}, place), {_get_keyword("items", "variant")})"""
    element_node = build_child(
        element_schema, path="node.path || '[' || place || ']'", value="element"
    )
    return f"""coalesce(
        transform(map_entries({_get_value(_OBJECT)}), (member, place) -> {member_node}),
        transform({_get_value(_ARRAY)}, (element, place) -> {element_node}))"""


def _subschema_nodes(keyword: str) -> str:
    """Build SQL that pairs the node's value with each subschema of ``keyword``."""
    branch = (
        _schema_path(keyword) if keyword in _COMBINATOR_CONDITIONS else "node.branch"
    )
    subschema_node = _build_node("listed", _schema_path(keyword), branch=branch)
    return f"transform({_get_subschemas(keyword)}, (listed, place) -> {subschema_node})"


def _ref_nodes(root_schema: str) -> str:
    """Build SQL that pairs the node's value with its ``$ref`` target, skipping reference cycles."""
    pointer = _get_keyword("$ref", "string")
    followed = f"concat(node.followed, array({pointer}))"
    ref_node = _build_node(
        _resolve_ref(root_schema), _schema_path("ref", "0"), followed=followed
    )
    return f"IF(NOT array_contains(node.followed, {pointer}), array({ref_node}), NULL)"


def _child_nodes(root_schema: str) -> str:
    """Build SQL for all children of ``node`` that have a schema to validate against."""
    node_arrays = (
        _member_nodes(),
        _ref_nodes(root_schema),
        *map(_subschema_nodes, ("allOf", *_COMBINATOR_CONDITIONS)),
    )
    children = ", ".join(f"coalesce({nodes}, array())" for nodes in node_arrays)
    return f"filter(concat({children}), child -> child.schema IS NOT NULL)"


def _resolve_combinators(errors: str, combinator_nodes: str) -> str:
    """Build SQL that evaluates combinators bottom-up and returns the top-level error messages."""
    is_violated = " OR ".join(
        f"""NOT array_size(filter(
            {_get_subschemas(keyword)},
            (listed, place) -> NOT array_contains(known.branch, {_schema_path(keyword)}))) {condition}"""
        for keyword, condition in _COMBINATOR_CONDITIONS.items()
    )
    error = "named_struct('branch', node.branch, 'text', 'wrong_choice:' || node.path)"
    merge_fn = (
        f"(known, node) -> IF({is_violated}, concat(array({error}), known), known)"
    )
    all_errors = f"aggregate(reverse({combinator_nodes}), {errors}, {merge_fn})"
    return f"filter({all_errors}, fault -> fault.branch = '').text"


def schema_violations(value: str, schema: str) -> str:
    """Build SQL listing a variant's schema violations, such as ``missing:$.city``; empty if valid.

    Validation is breadth-first. A schema's depth is at most its number of opening braces plus
    one; with references, that depth may be traversed again for each object or array in the value.
    """
    max_passes = rf"""IF(
        contains(to_json({schema}), '"$ref"'), regexp_count(to_json({value}), r'[{{\[]') + 1, 1)"""
    levels = (
        f"sequence(1, (regexp_count(to_json({schema}), '[{{]') + 1) * {max_passes})"
    )
    root_node = _build_node(
        schema, "''", path="'$'", value=value, branch="''", followed="array()"
    )
    has_combinator = " OR ".join(
        f"{_get_subschemas(keyword)} IS NOT NULL" for keyword in _COMBINATOR_CONDITIONS
    )
    errors = f"flatten(transform(state.pending, node -> {_node_errors(schema)}))"
    return f"""aggregate(
        {levels},
        named_struct(
            'pending', CAST(array({root_node}) AS {_NODES_TYPE}),
            'choices', CAST(array() AS {_NODES_TYPE}),
            'faults', CAST(array() AS {_ERRORS_TYPE})),
        (state, level) -> named_struct(
            'pending', flatten(transform(state.pending, node -> {_child_nodes(schema)})),
            'choices', concat(state.choices, filter(state.pending, node -> {has_combinator})),
            'faults', concat(state.faults, {errors})),
        state -> {_resolve_combinators("state.faults", "state.choices")})"""
