-- The personas and their perks, by priority.
SELECT *
FROM (
    VALUES
        (1, 'Jetsetter', '1 Free Hotel Night with Flight'),
        (2, 'Flexer', 'No Cancellation Fees'),
        (3, 'Lounger', 'Free Hotel Meal'),
        (4, 'Packmaster', 'Free Checked Bag'),
        (5, 'Bargainer', 'Exclusive Special Discounts'),
        (6, 'Default', '10% Discount')
) AS personas (priority, persona, perk)
