"""DuckDB reference queries for the explicit-schema jobs in `quayside.queries.documents`.

DuckDB keeps the first occurrence of a duplicate key and accepts trailing commas, so these queries
are only valid for files that have neither.
"""


def _text(json_expr: str) -> str:
    return (
        f"CASE WHEN json_type({json_expr}) = 'VARCHAR' THEN ({json_expr}) ->> '$' END"
    )


def _integer(json_expr: str) -> str:
    return f"CASE WHEN json_type({json_expr}) LIKE '%BIGINT' THEN try_cast({json_expr} AS BIGINT) END"


def _boolean(json_expr: str) -> str:
    return (
        f"CASE WHEN json_type({json_expr}) = 'BOOLEAN' THEN ({json_expr})::BOOLEAN END"
    )


WITH_STUDENTS = f"""
WITH files AS (
    SELECT file_id, shape, arrived_at,
           CASE WHEN shape IN ('flat', 'roster', 'nested', 'deep')
                 AND json_type(parsed) = if(shape = 'flat', 'ARRAY', 'OBJECT')
                THEN parsed END AS document
    FROM (SELECT *, try_cast(body AS JSON) AS parsed FROM class_documents)
), headers AS (
    SELECT file_id, {_text("document -> '$.school_name'")} AS school_name,
           if(shape = 'roster', {_text("document -> '$.class'")}, NULL) AS class_name,
           {_integer("class -> '$.level'")} AS class_level,
           {_text("class -> '$.room'")} AS class_room,
           {_text("class -> '$.teacher'")} AS class_teacher,
           if(shape = 'deep', {_boolean("class -> '$.facility.monitor'")}, NULL) AS monitor,
           if(shape = 'deep', {_boolean("class -> '$.facility.projector'")}, NULL) AS projector
    FROM (SELECT *, if(shape <> 'roster', document -> '$.class', NULL) AS class FROM files)
), elements AS (
    SELECT file_id, shape, arrived_at, unnest(listed) AS student,
           (generate_subscripts(listed, 1) - 1)::INT AS position
    FROM (SELECT *, if(shape = 'flat', document -> '$[*]', document -> '$.students[*]') AS listed
          FROM files)
), students AS (
    SELECT file_id, shape, arrived_at, position,
           {_text("student -> '$.id'")} AS id,
           {_text("student -> '$.name'")} AS name,
           {_integer("marks -> '$.math'")} AS math,
           {_integer("marks -> '$.physics'")} AS physics,
           {_integer("marks -> '$.chemistry'")} AS chemistry
    FROM (SELECT *, if(shape IN ('flat', 'roster'), student, student -> '$.grade') AS marks
          FROM elements)
    WHERE json_type(student) = 'OBJECT'
)"""

FLAT_STUDENTS = f"""
{WITH_STUDENTS}
SELECT file_id, id, name, math, physics, chemistry FROM students WHERE shape = 'flat'
"""

ROSTER_STUDENTS = f"""
{WITH_STUDENTS}
SELECT file_id, id, name, math, physics, chemistry FROM students WHERE shape = 'roster'
"""

NESTED_STUDENTS = f"""
{WITH_STUDENTS}
SELECT file_id, id, name, math AS grade_math, physics AS grade_physics,
       chemistry AS grade_chemistry, school_name, class_level, class_room, class_teacher
FROM students JOIN headers USING (file_id) WHERE shape = 'nested'
"""

DEEP_HEADERS = f"""
{WITH_STUDENTS}
SELECT file_id, school_name, class_level, class_room, class_teacher,
       monitor AS class_facility_monitor, projector AS class_facility_projector,
       CASE WHEN json_type(document, '$.students') = 'ARRAY'
            THEN json_array_length(document, '$.students')::INT END AS n_elements
FROM files JOIN headers USING (file_id) WHERE shape = 'deep' AND document IS NOT NULL
"""

ALL_STUDENTS = f"""
{WITH_STUDENTS}
SELECT * EXCLUDE (shape, arrived_at) FROM students JOIN headers USING (file_id)
"""

FILE_VALIDATION_RESULTS = f"""
{WITH_STUDENTS}, counts AS (
    SELECT file_id, count(position) AS n_students, n_students - count(id) AS n_without_id,
           count(id) - count(DISTINCT id) AS n_repeated,
           3 * n_students - count(*) FILTER (math BETWEEN 0 AND 100)
                          - count(*) FILTER (physics BETWEEN 0 AND 100)
                          - count(*) FILTER (chemistry BETWEEN 0 AND 100) AS n_bad_marks
    FROM files LEFT JOIN students USING (file_id) WHERE document IS NOT NULL GROUP BY file_id
)
SELECT file_id,
       CASE WHEN document IS NULL THEN 'malformed' WHEN n_students = 0 THEN 'no_students'
            WHEN n_without_id + n_repeated + n_bad_marks > 0 THEN 'faulty' ELSE 'ok' END AS verdict,
       n_students, n_without_id, n_repeated, n_bad_marks
FROM files LEFT JOIN counts USING (file_id)
"""

LATEST_MARKS = f"""
{WITH_STUDENTS}
SELECT id, name, math, physics, chemistry, file_id, arrived_at FROM students WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY arrived_at DESC, file_id DESC, position DESC) = 1
"""

SUBJECT_SUMMARY = f"""
{WITH_STUDENTS}
SELECT school_name, subject, count(*) AS n_marks, min(mark) AS min_mark, max(mark) AS max_mark,
       sum(mark) / count(*) AS mean_mark
FROM (SELECT school_name, unnest(['math', 'physics', 'chemistry']) AS subject,
             unnest([math, physics, chemistry]) AS mark
      FROM students JOIN headers USING (file_id) WHERE shape <> 'flat')
WHERE mark BETWEEN 0 AND 100 GROUP BY ALL
"""
