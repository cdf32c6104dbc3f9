-- Interest nodes: distinct lower-cased interests.
SELECT DISTINCT lower(interest) AS interest FROM user_interests
